SELECT shipment_id, line_no, vat_no, carton_id, CAST(position AS BIGINT) AS position FROM positions
