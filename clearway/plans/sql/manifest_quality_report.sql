SELECT r.shipment_id, r.raw_rows, r.raw_rows - d.distinct_rows AS repeated_rows,
       d.distinct_rows - coalesce(c.current_lines, 0) AS superseded_rows,
       coalesce(c.current_lines, 0) AS current_lines, coalesce(c.no_carton, 0) AS no_carton,
       coalesce(c.bad_price, 0) AS bad_price, coalesce(c.bad_quantity, 0) AS bad_quantity,
       coalesce(c.bad_weight, 0) AS bad_weight, coalesce(c.bad_hs_code, 0) AS bad_hs_code,
       coalesce(c.zero_quantity, 0) AS zero_quantity, coalesce(c.zero_weight, 0) AS zero_weight
FROM (SELECT shipment_id, count(*) AS raw_rows FROM manifest GROUP BY shipment_id) r
JOIN (SELECT shipment_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM manifest) x GROUP BY shipment_id) d
    USING (shipment_id)
LEFT JOIN (
    SELECT shipment_id, count(*) AS current_lines,
           sum(CAST(carton_id IS NULL AS BIGINT)) AS no_carton,
           sum(CAST(price_n IS NULL AS BIGINT)) AS bad_price,
           sum(CAST(qty_n IS NULL AS BIGINT)) AS bad_quantity,
           sum(CAST(gross_n IS NULL AS BIGINT)) AS bad_weight,
           sum(CAST(hs_n IS NULL AS BIGINT)) AS bad_hs_code,
           sum(CAST(coalesce(qty_n = 0, false) AS BIGINT)) AS zero_quantity,
           sum(CAST(coalesce(gross_n = 0, false) AS BIGINT)) AS zero_weight
    FROM num GROUP BY shipment_id
) c USING (shipment_id)
