SELECT shipment_id, line_no, split_part(tracking_no, '.', 1) AS tracking_no,
       split_part(postcode, '.', 1) AS postcode
FROM cur
