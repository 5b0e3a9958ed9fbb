WITH RECURSIVE plain AS (
    SELECT regexp_replace(upper(regexp_replace(vat_no, '\s+', '', 'g')), '-[0-9]+$', '') AS vat,
        upper(regexp_replace(eori, '\s+', '', 'g')) AS eori, shipment_id, vat_no, line_value
    FROM lines
),
pairs AS (SELECT DISTINCT vat, eori FROM plain WHERE vat <> ''),
reach AS (
    SELECT DISTINCT vat, vat AS other FROM pairs
    UNION
    SELECT r.vat, b.vat FROM reach r JOIN pairs a ON a.vat = r.other AND a.eori <> '' JOIN pairs b ON b.eori = a.eori
),
owner AS (SELECT vat, min(other) AS importer_id FROM reach GROUP BY vat)
SELECT importer_id, list_sort(list(DISTINCT vat)) AS vat_nos,
    coalesce(list_sort(list(DISTINCT eori) FILTER (eori <> '')), []) AS eoris,
    count(DISTINCT shipment_id) AS shipments, count(DISTINCT (shipment_id, vat_no)) AS houses, count(*) AS lines,
    CAST(coalesce(sum(line_value), 0) AS DECIMAL(38,4)) AS value
FROM plain JOIN owner USING (vat) GROUP BY importer_id
