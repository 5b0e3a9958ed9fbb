SELECT l.shipment_id, l.value_lines, h.value_houses, c.value_codes, l.gross_lines, h.gross_houses,
       c.gross_codes, f.carton_flags, h.house_cartons,
       l.value_lines IS NOT DISTINCT FROM h.value_houses AND h.value_houses IS NOT DISTINCT FROM c.value_codes
       AND l.gross_lines IS NOT DISTINCT FROM h.gross_houses AND h.gross_houses IS NOT DISTINCT FROM c.gross_codes
       AND f.carton_flags IS NOT DISTINCT FROM h.house_cartons AS consistent
FROM (SELECT shipment_id, CAST(sum(line_value) AS DECIMAL(38,4)) AS value_lines,
             CAST(sum(gross_kg) AS DECIMAL(38,3)) AS gross_lines FROM lines GROUP BY shipment_id) l
JOIN (SELECT shipment_id, CAST(sum(value) AS DECIMAL(38,4)) AS value_houses,
             CAST(sum(gross_kg) AS DECIMAL(38,3)) AS gross_houses,
             CAST(sum(cartons) AS BIGINT) AS house_cartons FROM house_tot GROUP BY shipment_id) h USING (shipment_id)
JOIN (SELECT shipment_id, CAST(sum(v) AS DECIMAL(38,4)) AS value_codes, CAST(sum(g) AS DECIMAL(38,3)) AS gross_codes
      FROM (SELECT shipment_id, vat_no, hs_code, sum(line_value) AS v, sum(gross_kg) AS g
            FROM lines GROUP BY shipment_id, vat_no, hs_code) x GROUP BY shipment_id) c USING (shipment_id)
JOIN (SELECT shipment_id, CAST(count(*) AS BIGINT) AS carton_flags
      FROM (SELECT DISTINCT shipment_id, vat_no, carton_id FROM lines) y GROUP BY shipment_id) f USING (shipment_id)
