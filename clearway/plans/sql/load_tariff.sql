SELECT * FROM tariff_loaded
