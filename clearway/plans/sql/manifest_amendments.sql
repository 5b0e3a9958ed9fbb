SELECT b.shipment_id, b.line_no, b.versions, b.first_received_at, b.last_received_at,
       bool_or(f.quantity IS DISTINCT FROM l.quantity) AS quantity_changed,
       bool_or(f.unit_price IS DISTINCT FROM l.unit_price) AS price_changed
FROM (SELECT shipment_id, line_no, count(DISTINCT received_at) AS versions,
             min(received_at) AS first_received_at, max(received_at) AS last_received_at
      FROM manifest GROUP BY shipment_id, line_no HAVING count(DISTINCT received_at) >= 2) b
JOIN manifest f ON f.shipment_id = b.shipment_id AND f.line_no = b.line_no AND f.received_at = b.first_received_at
JOIN manifest l ON l.shipment_id = b.shipment_id AND l.line_no = b.line_no AND l.received_at = b.last_received_at
GROUP BY ALL
