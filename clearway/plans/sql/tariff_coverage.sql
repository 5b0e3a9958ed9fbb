SELECT shipment_id, count(*) AS lines, sum(CAST(hs_code IS NULL AS BIGINT)) AS invalid_code,
       sum(CAST(kb AS BIGINT)) AS known_before, sum(CAST(ka AS BIGINT)) AS known_after,
       CAST(coalesce(sum(CASE WHEN ka THEN line_value END), 0) AS DECIMAL(38,4)) AS value_known_after
FROM (
    SELECT l.shipment_id, l.hs_code, l.line_value,
           l.hs_code IN (SELECT hs_code FROM tariff_loaded WHERE hs_code IS NOT NULL) AS kb,
           l.hs_code IN (SELECT hs_code FROM refreshed WHERE hs_code IS NOT NULL) AS ka
    FROM lines l
) x
GROUP BY shipment_id
