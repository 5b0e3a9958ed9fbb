SELECT shipment_id, vat_no, CAST(min(position) AS BIGINT) AS run_start, CAST(max(position) AS BIGINT) AS run_end,
       CAST(count(*) AS BIGINT) AS run_length, any_value(carton_id) AS carton_id
FROM (
    SELECT *, sum(CASE WHEN carton_id IS NOT DISTINCT FROM prev THEN 0 ELSE 1 END)
              OVER (PARTITION BY shipment_id, vat_no ORDER BY position ROWS UNBOUNDED PRECEDING) AS run_id
    FROM (SELECT *, lag(carton_id) OVER (PARTITION BY shipment_id, vat_no ORDER BY position) AS prev,
                 position = 1 AS is_first FROM positions) a
) b
GROUP BY shipment_id, vat_no, run_id
