SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, country_code, count(*) AS lines,
       sum(CAST(is_under AS BIGINT)) AS undervalued_lines,
       CAST(coalesce(sum(CASE WHEN is_under THEN line_value END), 0) AS DECIMAL(38,4)) AS undervalued_value
FROM lines_bench GROUP BY ALL
