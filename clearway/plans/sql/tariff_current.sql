SELECT * FROM tariff_now
