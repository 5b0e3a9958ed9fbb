SELECT shipment_id, vat_no, hs_code,
       CAST(row_number() OVER (PARTITION BY shipment_id, vat_no ORDER BY hs_code ASC NULLS LAST) AS INTEGER) AS item_no
FROM (SELECT DISTINCT shipment_id, vat_no, hs_code FROM lines) d
