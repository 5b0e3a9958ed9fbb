SELECT vat_no, count(*) AS lines, count(DISTINCT shipment_id) AS shipments,
       CAST(sum(line_value) AS DECIMAL(38,4)) AS value, sum(CAST(is_under AS BIGINT)) AS undervalued_lines,
       sum(CAST(is_dumping AS BIGINT)) AS anti_dumping_lines,
       CAST(sum(CAST(is_under AS BIGINT)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS undervalued_share
FROM lines_bench GROUP BY vat_no
