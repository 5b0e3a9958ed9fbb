SELECT shipment_id, hs_code, description_zh, name_zh, CAST(sum(CAST(benchmark_eur_kg AS DECIMAL(38,10))) AS DOUBLE) / count(benchmark_eur_kg) AS mean_benchmark_eur_kg,
       CAST(sum(CAST(value_per_kg AS DECIMAL(38,10))) AS DOUBLE) / count(value_per_kg) AS mean_value_per_kg
FROM detail
WHERE hs_code IS NOT NULL AND description_zh IS NOT NULL AND name_zh IS NOT NULL
GROUP BY shipment_id, hs_code, description_zh, name_zh
