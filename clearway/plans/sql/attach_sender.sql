SELECT * FROM sender_by_shipment
