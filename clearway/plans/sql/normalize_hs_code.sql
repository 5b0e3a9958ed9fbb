SELECT shipment_id, line_no, hs_code AS hs_code_raw, hs_n AS hs_code, substr(hs_n, 1, 8) AS cn8 FROM num
