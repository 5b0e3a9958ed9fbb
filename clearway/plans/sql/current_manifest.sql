SELECT shipment_id, line_no, master_bill, waybill, carton_id, tracking_no, hs_code, name_en, name_zh,
       material, product_url, unit_price, quantity, gross_kg, vat_no, eori, consignee, street, postcode,
       city, country_code, country_name, delivery_country, incoterm, incoterm_city, regime, received_at
FROM cur
