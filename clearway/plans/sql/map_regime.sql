SELECT shipment_id, vat_no, p.regime AS regime,
       CASE WHEN contains(p.regime, 'GVR') THEN '4000' ELSE p.regime END AS declaration_regime
FROM profile
