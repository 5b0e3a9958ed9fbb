SELECT l.shipment_id, b.master_bill_label, count(DISTINCT vat_no) AS importers,
       count(DISTINCT carton_id) AS cartons, CAST(sum(gross_kg) AS DECIMAL(38,3)) AS gross_kg,
       count(*) AS lines, count(*) >= 1980 AS over_capacity
FROM lines l JOIN labels b USING (shipment_id)
GROUP BY l.shipment_id, b.master_bill_label
