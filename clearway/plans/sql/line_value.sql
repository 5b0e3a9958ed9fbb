SELECT shipment_id, line_no, line_value FROM lines
