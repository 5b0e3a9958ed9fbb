SELECT shipment_id, line_no, value_per_kg FROM lines
