SELECT p.shipment_id, p.vat_no,
       coalesce(s.sender_city, '') || ' ' || coalesce(s.sender_postcode, '') || ' ' || coalesce(s.sender_country, '') AS sender_line2,
       coalesce(p.p.city, '') || ' ' || coalesce(p.p.postcode, '') || ' ' || coalesce(p.p.country_name, '') AS consignee_line2
FROM profile p LEFT JOIN sender_by_shipment s USING (shipment_id)
