SELECT c.shipment_id, c.waybill, c.hs_code, c.value_per_kg, c.name_en, c.name_zh, t.benchmark_eur_kg,
       c.value_per_kg - t.benchmark_eur_kg AS gap, c.value_per_kg - t.benchmark_eur_kg < 0 AS undervalued
FROM candidates c LEFT JOIN tariff_loaded t ON c.hs_code = t.hs_code
