SELECT c.shipment_id, c.waybill, c.hs_code, c.value_per_kg, c.name_en, c.name_zh, t.duty,
       t.benchmark_eur_kg, t.anti_dumping, t.description_en, t.description_zh, t.looked_up_on, t.link
FROM candidates c LEFT JOIN tariff_loaded t ON c.hs_code = t.hs_code
