SELECT shipment_id, max(fee) AS fee, count(*) AS houses, CAST(sum(freight) AS BIGINT) AS allocated,
       CAST(sum(freight) AS DOUBLE) - max(fee) AS drift,
       abs(CAST(sum(freight) AS DOUBLE) - max(fee)) <= count(*) * 0.5 AS within_bound
FROM freight GROUP BY shipment_id
