SELECT shipment_id, carton_id, count(DISTINCT vat_no) AS houses, list_sort(list(DISTINCT vat_no)) AS vat_nos,
       count(*) AS lines, count(DISTINCT waybill) AS waybills
FROM lines GROUP BY shipment_id, carton_id
HAVING count(DISTINCT vat_no) >= 2
