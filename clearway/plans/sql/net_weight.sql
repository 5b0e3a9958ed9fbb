SELECT m.shipment_id, m.line_no, CAST(m.ship_cartons AS BIGINT) AS cartons_in_shipment,
       m.unit_net_n AS unit_net_kg,
       round_even(m.unit_net_n * CAST(m.qty_n AS DOUBLE) * 100, 0) / 100 AS net_kg
FROM meas2 m
