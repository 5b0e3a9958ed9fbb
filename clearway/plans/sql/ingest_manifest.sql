SELECT shipment_id, line_no, received_at, carton_id, hs_n AS hs_code, price_n AS unit_price,
       qty_n AS quantity, gross_n AS gross_kg, vat_no, waybill,
       list_filter([CASE WHEN carton_id IS NULL THEN 'no_carton' END,
                    CASE WHEN price_n IS NULL THEN 'bad_price' END,
                    CASE WHEN qty_n IS NULL THEN 'bad_quantity' END,
                    CASE WHEN gross_n IS NULL THEN 'bad_weight' END,
                    CASE WHEN hs_n IS NULL THEN 'bad_hs_code' END], lambda x: x IS NOT NULL) AS issues
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(TRY_CAST(trim(unit_price) AS DECIMAL(38,10)) AS DECIMAL(18,4)) END AS price_n,
        CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(trunc(TRY_CAST(trim(quantity) AS DECIMAL(38,10))) AS BIGINT) END AS qty_n,
        CASE WHEN regexp_full_match(trim(gross_kg), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(TRY_CAST(trim(gross_kg) AS DECIMAL(38,10)) AS DECIMAL(18,3)) END AS gross_n,
        CASE WHEN NOT regexp_full_match(regexp_replace(trim(hs_code), '\.0$', ''), '[0-9]+') THEN NULL
             WHEN length(regexp_replace(trim(hs_code), '\.0$', '')) > 10
                 THEN substr(regexp_replace(trim(hs_code), '\.0$', ''), 1, 10)
             WHEN length(regexp_replace(trim(hs_code), '\.0$', '')) = 9
                 THEN '0' || regexp_replace(trim(hs_code), '\.0$', '')
             ELSE regexp_replace(trim(hs_code), '\.0$', '') END AS hs_n
    FROM manifest
) m
