SELECT shipment_id, line_no, price_n AS unit_price, qty_n AS quantity, gross_n AS gross_kg FROM num
