SELECT hs_code, count(*) AS lines, count(DISTINCT vat_no) AS importers, CAST(sum(CAST(value_per_kg AS DECIMAL(38,10))) AS DOUBLE) / count(value_per_kg) AS mean_value_per_kg,
       max(bench_now) AS benchmark_eur_kg, sum(CAST(is_under AS BIGINT)) AS undervalued_lines,
       CAST(sum(CAST(is_under AS BIGINT)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS undervalued_share
FROM lines_bench WHERE hs_code IS NOT NULL GROUP BY hs_code
