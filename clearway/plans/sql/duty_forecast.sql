WITH newest AS (
    SELECT hs_code, regexp_replace(duty, '\s+', '', 'g') AS rate, anti_dumping FROM refreshed WHERE hs_code IS NOT NULL
    QUALIFY coalesce(looked_up_on, DATE '0001-01-01') = max(coalesce(looked_up_on, DATE '0001-01-01')) OVER (PARTITION BY hs_code)
),
items AS (
    SELECT shipment_id, vat_no, hs_code, CAST(sum(line_value) AS DECIMAL(38,4)) AS value,
           CAST(sum(CAST(net_kg AS DECIMAL(38,2))) AS DOUBLE) AS net_kg
    FROM lines GROUP BY ALL
)
SELECT shipment_id, vat_no, i.hs_code, value, net_kg,
    max(CASE WHEN regexp_full_match(rate, '[0-9]+(\.[0-9]+)?%')
             THEN CAST(value AS DOUBLE) * CAST(split_part(rate, '%', 1) AS DOUBLE) / 100
             WHEN regexp_full_match(rate, '[0-9]+(\.[0-9]+)?%\+[0-9]+(\.[0-9]+)?EUR/100kg')
             THEN CAST(value AS DOUBLE) * CAST(split_part(rate, '%', 1) AS DOUBLE) / 100
                  + net_kg * CAST(regexp_extract(rate, '\+([0-9.]+)EUR', 1) AS DOUBLE) / 100 END) AS duty_eur,
    bool_or(anti_dumping) AS anti_dumping
FROM items i LEFT JOIN newest n ON i.hs_code = n.hs_code GROUP BY ALL
