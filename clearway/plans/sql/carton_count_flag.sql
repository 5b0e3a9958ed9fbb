SELECT shipment_id, line_no, vat_no, carton_id,
       CAST(CASE WHEN position = min(position) OVER (PARTITION BY shipment_id, vat_no, carton_id)
                 THEN 1 ELSE 0 END AS INTEGER) AS carton_count
FROM positions
