WITH weighed AS (
    SELECT *, lower(trim(name_en)) AS en, lower(trim(name_zh)) AS zh, CAST(gross_kg AS DOUBLE) / quantity AS piece_kg
    FROM lines WHERE quantity > 0 AND gross_kg > 0 AND (trim(name_en) <> '' OR trim(name_zh) <> '')
),
typical AS (SELECT en, zh, median(piece_kg) AS typical_kg FROM weighed GROUP BY en, zh),
best AS (SELECT hs_code, max(benchmark_eur_kg) AS benchmark_eur_kg FROM refreshed GROUP BY hs_code)
SELECT shipment_id, line_no, vat_no, hs_code, value_per_kg, benchmark_eur_kg, piece_kg, typical_kg,
       CAST(unit_price AS DOUBLE) / typical_kg AS typical_value_per_kg
FROM weighed JOIN typical USING (en, zh) JOIN best USING (hs_code)
WHERE value_per_kg >= benchmark_eur_kg AND piece_kg < typical_kg
  AND CAST(unit_price AS DOUBLE) / typical_kg < benchmark_eur_kg
