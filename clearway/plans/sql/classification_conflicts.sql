WITH named AS (SELECT *, lower(trim(name_en)) AS product_en FROM lines WHERE hs_code IS NOT NULL AND trim(name_en) <> ''),
codes AS (
    SELECT product_en, hs_code, count(*) AS lines, count(DISTINCT vat_no) AS importers,
           CAST(sum(line_value) AS DECIMAL(38,4)) AS value, CAST(sum(CAST(net_kg AS DECIMAL(38,2))) AS DOUBLE) AS net_kg
    FROM named GROUP BY product_en, hs_code
),
conflicts AS (
    SELECT *, first_value(hs_code) OVER (PARTITION BY product_en ORDER BY lines DESC, hs_code) AS main_code
    FROM codes QUALIFY count(*) OVER (PARTITION BY product_en) > 1
),
newest AS (
    SELECT hs_code, regexp_replace(duty, '\s+', '', 'g') AS rate FROM refreshed WHERE hs_code IS NOT NULL
    QUALIFY coalesce(looked_up_on, DATE '0001-01-01') = max(coalesce(looked_up_on, DATE '0001-01-01')) OVER (PARTITION BY hs_code)
),
rates AS (
    SELECT hs_code, TRY_CAST(split_part(rate, '%', 1) AS DOUBLE) AS percent,
           CASE WHEN contains(rate, '+') THEN CAST(regexp_extract(rate, '\+([0-9.]+)EUR', 1) AS DOUBLE) END AS per_100_kg
    FROM newest WHERE regexp_full_match(rate, '[0-9]+(\.[0-9]+)?%(\+[0-9]+(\.[0-9]+)?EUR/100kg)?')
),
duties AS (
    SELECT product_en, c.hs_code, r.hs_code AS rated,
           max(CAST(value AS DOUBLE) * percent / 100
               + CASE WHEN per_100_kg IS NULL THEN 0 ELSE net_kg * per_100_kg / 100 END) AS duty
    FROM conflicts c JOIN rates r ON r.hs_code IN (c.hs_code, c.main_code) GROUP BY ALL
)
SELECT c.*, own.duty AS duty_eur, main.duty AS main_duty_eur
FROM conflicts c
LEFT JOIN duties own ON own.product_en = c.product_en AND own.hs_code = c.hs_code AND own.rated = c.hs_code
LEFT JOIN duties main ON main.product_en = c.product_en AND main.hs_code = c.hs_code AND main.rated = c.main_code
