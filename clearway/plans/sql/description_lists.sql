SELECT shipment_id, vat_no, 'house' AS level, CAST(NULL AS VARCHAR) AS hs_code,
       string_agg(DISTINCT name_en, ', ' ORDER BY name_en) AS descriptions
FROM lines GROUP BY shipment_id, vat_no
UNION ALL
SELECT shipment_id, vat_no, 'code' AS level, hs_code,
       string_agg(DISTINCT name_en, ', ' ORDER BY name_en) AS descriptions
FROM lines GROUP BY shipment_id, vat_no, hs_code
