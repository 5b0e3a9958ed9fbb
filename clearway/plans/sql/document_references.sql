SELECT n.shipment_id, n.vat_no,
       b.master_bill_label || ' - ' || CAST(n.house_no AS VARCHAR) AS reference,
       'HBL - ' || b.master_bill_label || ' - ' || CAST(n.house_no AS VARCHAR) AS invoice_no,
       b.master_bill_label || '-HBL-' || CAST(n.house_no AS VARCHAR) AS house_bill
FROM house_numbers n JOIN labels b USING (shipment_id)
