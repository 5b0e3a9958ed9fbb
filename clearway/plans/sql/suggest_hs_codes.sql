WITH known AS (SELECT DISTINCT hs_code FROM refreshed WHERE hs_code IS NOT NULL),
named AS (
    SELECT lower(trim(name_en)) AS product_en, lower(trim(name_zh)) AS product_zh, l.hs_code, line_value,
           k.hs_code IS NOT NULL AS settled
    FROM lines l LEFT JOIN known k USING (hs_code)
),
usual AS (
    SELECT product_en, product_zh, hs_code, count(*) AS support, sum(count(*)) OVER (PARTITION BY product_en, product_zh) AS total
    FROM named WHERE settled AND (product_en <> '' OR product_zh <> '') GROUP BY product_en, product_zh, hs_code
    QUALIFY row_number() OVER (PARTITION BY product_en, product_zh ORDER BY count(*) DESC, hs_code) = 1
),
unsettled AS (
    SELECT product_en, product_zh, count(*) AS open_lines, CAST(coalesce(sum(line_value), 0) AS DECIMAL(38,4)) AS open_value
    FROM named WHERE NOT settled GROUP BY ALL
)
SELECT product_en, product_zh, open_lines, open_value, hs_code AS suggested_code,
       coalesce(support, 0) AS support_lines, CAST(support AS DOUBLE) / CAST(total AS DOUBLE) AS support_share
FROM unsettled LEFT JOIN usual USING (product_en, product_zh)
