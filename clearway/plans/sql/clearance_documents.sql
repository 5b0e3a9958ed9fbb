SELECT h.shipment_id, h.vat_no, h.house_no, h.master_bill_label, h.house_bill, h.invoice_no, h.reference,
       h.invoice_date, h.currency, h.sender_name, h.sender_street, h.sender_line2, h.consignee, h.eori,
       h.consignee_street, h.consignee_line2, h.incoterm, h.incoterm_city, h.delivery_country, h.regime,
       t.cartons, t.quantity, t.value, t.net_kg, t.gross_kg, t.hs_codes, f.freight
FROM header h JOIN house_tot t USING (shipment_id, vat_no) JOIN freight f USING (shipment_id, vat_no)
