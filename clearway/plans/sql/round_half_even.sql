SELECT shipment_id, line_no, vpk_raw AS raw, round_even(vpk_raw * 100, 0) / 100 AS r2,
       round_even(vpk_raw, 0) AS r0
FROM meas2
