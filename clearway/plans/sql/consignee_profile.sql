SELECT shipment_id, vat_no, p.consignee, p.eori, p.street, p.postcode, p.city, p.country_code,
       p.country_name, p.delivery_country, p.incoterm, p.incoterm_city, p.regime
FROM profile
