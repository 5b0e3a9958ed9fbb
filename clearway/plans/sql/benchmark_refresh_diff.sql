SELECT t.hs_code, substr(t.hs_code, 1, 8) AS cn8, t.benchmark_eur_kg AS stored, b.benchmark_eur_kg AS computed,
       b.benchmark_eur_kg - t.benchmark_eur_kg AS diff, t.looked_up_on
FROM tariff_now t
JOIN bench b ON b.cn8 = substr(t.hs_code, 1, 8) AND b.resolved
