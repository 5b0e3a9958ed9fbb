SELECT shipment_id, hs_code, true AS undervalued, name_en, name_zh,
       CAST(sum(CAST(benchmark_eur_kg AS DECIMAL(38,10))) AS DOUBLE) / count(benchmark_eur_kg) AS mean_benchmark_eur_kg, CAST(sum(CAST(value_per_kg AS DECIMAL(38,10))) AS DOUBLE) / count(value_per_kg) AS mean_value_per_kg,
       CAST(sum(CAST(gap AS DECIMAL(38,10))) AS DOUBLE) / count(gap) AS mean_gap
FROM detail
WHERE undervalued AND hs_code IS NOT NULL AND name_en IS NOT NULL AND name_zh IS NOT NULL
GROUP BY shipment_id, hs_code, name_en, name_zh
