SELECT shipment_id, line_no, master_bill, waybill, tracking_no, name_en, name_zh, material, product_url,
       vat_no, eori, consignee, street, postcode, city, country_code, country_name, delivery_country,
       incoterm, incoterm_city, regime
FROM lines
