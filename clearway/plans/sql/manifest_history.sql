SELECT h.*, (SELECT min(l.received_at) FROM manifest l
             WHERE l.shipment_id = h.shipment_id AND l.line_no = h.line_no
               AND l.received_at > h.received_at) AS valid_until
FROM (SELECT *, count(*) AS copies FROM manifest GROUP BY ALL) h
