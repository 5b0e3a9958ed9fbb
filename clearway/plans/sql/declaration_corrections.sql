WITH versions AS (
    SELECT *, min(received_at) OVER w AS first_at, max(received_at) OVER w AS last_at
    FROM (SELECT DISTINCT * FROM manifest) WINDOW w AS (PARTITION BY shipment_id, line_no)
),
typed AS (
    SELECT shipment_id, coalesce(vat_no, '') AS vat_no, received_at = first_at AS was, received_at = last_at AS now,
        CASE WHEN NOT regexp_full_match(regexp_replace(trim(hs_code), '\.0$', ''), '[0-9]+') THEN NULL
             WHEN length(regexp_replace(trim(hs_code), '\.0$', '')) > 10 THEN substr(regexp_replace(trim(hs_code), '\.0$', ''), 1, 10)
             WHEN length(regexp_replace(trim(hs_code), '\.0$', '')) = 9 THEN '0' || regexp_replace(trim(hs_code), '\.0$', '')
             ELSE regexp_replace(trim(hs_code), '\.0$', '') END AS hs_code,
        CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(trunc(TRY_CAST(trim(quantity) AS DECIMAL(38,10))) AS BIGINT) END AS qty,
        CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(TRY_CAST(trim(unit_price) AS DECIMAL(38,10)) AS DECIMAL(18,4)) END AS price,
        CASE WHEN regexp_full_match(trim(gross_kg), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(TRY_CAST(trim(gross_kg) AS DECIMAL(38,10)) AS DECIMAL(18,3)) END AS kg
    FROM versions WHERE carton_id IS NOT NULL AND received_at IN (first_at, last_at)
),
items AS (
    SELECT shipment_id, vat_no, hs_code, bool_or(was) AS was, bool_or(now) AS now,
        CAST(sum(qty) FILTER (was) AS BIGINT) AS quantity_first, CAST(sum(qty) FILTER (now) AS BIGINT) AS quantity_current,
        CAST(sum(price * qty) FILTER (was) AS DECIMAL(38,4)) AS value_first,
        CAST(sum(price * qty) FILTER (now) AS DECIMAL(38,4)) AS value_current,
        CAST(sum(kg) FILTER (was) AS DECIMAL(38,3)) AS gross_kg_first,
        CAST(sum(kg) FILTER (now) AS DECIMAL(38,3)) AS gross_kg_current
    FROM typed GROUP BY shipment_id, vat_no, hs_code
)
SELECT shipment_id, vat_no, hs_code, CASE WHEN NOT was THEN 'added' WHEN NOT now THEN 'removed' ELSE 'changed' END AS change,
    quantity_first, quantity_current, value_first, value_current, gross_kg_first, gross_kg_current
FROM items WHERE NOT was OR NOT now OR quantity_first IS DISTINCT FROM quantity_current
    OR value_first IS DISTINCT FROM value_current OR gross_kg_first IS DISTINCT FROM gross_kg_current
