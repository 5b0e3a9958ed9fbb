SELECT *, false AS is_new FROM tariff_loaded
UNION ALL
SELECT *, true AS is_new FROM new_rows
