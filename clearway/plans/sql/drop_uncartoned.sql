SELECT shipment_id, line_no, carton_id, received_at FROM cur WHERE carton_id IS NOT NULL
