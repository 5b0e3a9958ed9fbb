WITH judged AS (
    SELECT *, unit_price IS NULL OR quantity IS NULL OR gross_kg IS NULL AS bad,
        hs_code IS NULL OR hs_code NOT IN (SELECT hs_code FROM refreshed WHERE hs_code IS NOT NULL) AS unknown,
        upper(regexp_replace(incoterm, '\s+', '', 'g')) AS t1, upper(regexp_replace(incoterm_city, '\s+', '', 'g')) AS t2,
        upper(regexp_replace(delivery_country, '\s+', '', 'g')) AS t3, upper(regexp_replace(regime, '\s+', '', 'g')) AS t4
    FROM lines
),
houses_judged AS (
    SELECT shipment_id, vat_no, count(*) AS lines, count(*) FILTER (bad OR unknown) AS blocked_lines,
        list_filter([CASE WHEN bool_or(bad) THEN 'bad_number' END, CASE WHEN bool_or(unknown) THEN 'code_not_found' END,
            CASE WHEN shipment_id NOT IN (SELECT shipment_id FROM shipment_params WHERE sender_id IN (SELECT sender_id FROM senders))
                 THEN 'no_sender' END,
            CASE WHEN greatest(count(DISTINCT t1), count(DISTINCT t2), count(DISTINCT t3), count(DISTINCT t4)) > 1
                 THEN 'mixed_terms' END], lambda x: x IS NOT NULL) AS blockers
    FROM judged GROUP BY shipment_id, vat_no
)
SELECT *, len(blockers) = 0 AS ready FROM houses_judged
