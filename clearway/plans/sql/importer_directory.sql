SELECT vat_no, d.consignee, d.eori, d.street, d.postcode, d.city, d.country_code, first_seen, last_seen,
       shipments, lines
FROM (
    SELECT vat_no,
           arg_max({'consignee': consignee, 'eori': eori, 'street': street, 'postcode': postcode,
                    'city': city, 'country_code': country_code},
                   {'r': received_at, 's': shipment_id, 'l': line_no}) AS d,
           min(received_at) AS first_seen, max(received_at) AS last_seen,
           count(DISTINCT shipment_id) AS shipments, count(*) AS lines
    FROM lines GROUP BY vat_no
) x
