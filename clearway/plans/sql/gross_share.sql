SELECT shipment_id, line_no, gross_share FROM lines
