SELECT shipment_id, count(*) AS candidates, sum(CAST(u AS BIGINT)) AS undervalued,
       sum(CAST(a AS BIGINT)) AS anti_dumping, sum(CAST(n AS BIGINT)) AS no_tariff
FROM (
    SELECT shipment_id, waybill, hs_code, value_per_kg, name_en, name_zh,
           bool_or(coalesce(undervalued, false)) AS u, bool_or(coalesce(anti_dumping, false)) AS a,
           bool_and(anti_dumping IS NULL) AS n
    FROM detail GROUP BY ALL
) c
GROUP BY shipment_id
