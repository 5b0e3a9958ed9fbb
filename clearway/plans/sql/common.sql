-- Shared views for the reference queries, in DuckDB SQL over the input
-- tables.  Each query file is appended after these definitions.
cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM manifest) d
    QUALIFY received_at = max(received_at) OVER (PARTITION BY shipment_id, line_no)
),
num AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(unit_price), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(TRY_CAST(trim(unit_price) AS DECIMAL(38,10)) AS DECIMAL(18,4)) END AS price_n,
        CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(trunc(TRY_CAST(trim(quantity) AS DECIMAL(38,10))) AS BIGINT) END AS qty_n,
        CASE WHEN regexp_full_match(trim(gross_kg), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN CAST(TRY_CAST(trim(gross_kg) AS DECIMAL(38,10)) AS DECIMAL(18,3)) END AS gross_n,
        CASE WHEN NOT regexp_full_match(regexp_replace(trim(hs_code), '\.0$', ''), '[0-9]+') THEN NULL
             WHEN length(regexp_replace(trim(hs_code), '\.0$', '')) > 10
                 THEN substr(regexp_replace(trim(hs_code), '\.0$', ''), 1, 10)
             WHEN length(regexp_replace(trim(hs_code), '\.0$', '')) = 9
                 THEN '0' || regexp_replace(trim(hs_code), '\.0$', '')
             ELSE regexp_replace(trim(hs_code), '\.0$', '') END AS hs_n
    FROM cur
),
cart AS (SELECT * FROM num WHERE carton_id IS NOT NULL),
ship AS (
    SELECT shipment_id, CAST(sum(gross_n) AS DECIMAL(38,3)) AS ship_gross,
           count(DISTINCT carton_id) AS ship_cartons
    FROM cart GROUP BY shipment_id
),
meas AS (
    SELECT c.*, s.ship_cartons,
        CAST(c.price_n * c.qty_n AS DECIMAL(38,4)) AS line_value_n,
        CASE WHEN CAST(s.ship_gross AS DOUBLE) <> 0
             THEN CAST(c.gross_n AS DOUBLE) / CAST(s.ship_gross AS DOUBLE) END AS gross_share_n,
        CASE WHEN c.gross_n <> 0
             THEN CAST(CAST(c.price_n * c.qty_n AS DECIMAL(38,4)) AS DOUBLE) / CAST(c.gross_n AS DOUBLE) END AS vpk_raw
    FROM cart c JOIN ship s USING (shipment_id)
),
meas2 AS (
    SELECT *,
        round_even((CASE WHEN qty_n <> 0 THEN (CAST(gross_n AS DOUBLE) - CAST(ship_cartons AS DOUBLE) * gross_share_n)
                    / CAST(qty_n AS DOUBLE) - 0.005 END) * 100, 0) / 100 AS unit_net_n,
        round_even(vpk_raw * 100, 0) / 100 AS vpk_n
    FROM meas
),
lines AS (
    SELECT shipment_id, line_no, coalesce(master_bill, '') AS master_bill, coalesce(waybill, '') AS waybill,
        carton_id, coalesce(split_part(tracking_no, '.', 1), '') AS tracking_no,
        hs_n AS hs_code, substr(hs_n, 1, 8) AS cn8,
        coalesce(name_en, '') AS name_en, coalesce(name_zh, '') AS name_zh,
        coalesce(material, '') AS material, coalesce(product_url, '') AS product_url,
        price_n AS unit_price, qty_n AS quantity, gross_n AS gross_kg,
        coalesce(vat_no, '') AS vat_no, coalesce(eori, '') AS eori, coalesce(consignee, '') AS consignee,
        coalesce(street, '') AS street, coalesce(split_part(postcode, '.', 1), '') AS postcode,
        coalesce(city, '') AS city, coalesce(country_code, '') AS country_code,
        coalesce(country_name, '') AS country_name, coalesce(delivery_country, '') AS delivery_country,
        coalesce(incoterm, '') AS incoterm, coalesce(incoterm_city, '') AS incoterm_city,
        coalesce(regime, '') AS regime, received_at,
        line_value_n AS line_value, gross_share_n AS gross_share, unit_net_n AS unit_net_kg,
        round_even(unit_net_n * CAST(qty_n AS DOUBLE) * 100, 0) / 100 AS net_kg,
        vpk_n AS value_per_kg
    FROM meas2
),
tariff_loaded AS (
    SELECT
        CASE WHEN NOT regexp_full_match(regexp_replace(trim(hs_code), '\.0$', ''), '[0-9]+') THEN NULL
             WHEN length(regexp_replace(trim(hs_code), '\.0$', '')) > 10
                 THEN substr(regexp_replace(trim(hs_code), '\.0$', ''), 1, 10)
             WHEN length(regexp_replace(trim(hs_code), '\.0$', '')) = 9
                 THEN '0' || regexp_replace(trim(hs_code), '\.0$', '')
             ELSE regexp_replace(trim(hs_code), '\.0$', '') END AS hs_code,
        duty, benchmark_eur_kg,
        coalesce(lower(trim(anti_dumping)) = 'anti-dumping', false) AS anti_dumping,
        description_en, description_zh, looked_up_on, link
    FROM tariff
),
candidates AS (
    SELECT DISTINCT shipment_id, waybill, hs_code, value_per_kg, name_en, name_zh FROM lines
),
senders_loaded AS (
    SELECT sender_id, sender_name, sender_address, sender_country, sender_street, sender_city,
           split_part(sender_postcode, '.', 1) AS sender_postcode
    FROM senders
),
houses AS (SELECT DISTINCT shipment_id, vat_no FROM lines),
house_numbers AS (
    SELECT shipment_id, vat_no,
           CAST(row_number() OVER (PARTITION BY shipment_id ORDER BY vat_no) AS INTEGER) AS house_no
    FROM houses
),
positions AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id, vat_no
                                 ORDER BY carton_id, line_no, waybill NULLS FIRST, hs_code NULLS FIRST,
                                          name_en NULLS FIRST, name_zh NULLS FIRST, quantity NULLS FIRST,
                                          unit_price NULLS FIRST, gross_kg NULLS FIRST, material NULLS FIRST,
                                          product_url NULLS FIRST, tracking_no NULLS FIRST, master_bill NULLS FIRST,
                                          eori NULLS FIRST, consignee NULLS FIRST, street NULLS FIRST,
                                          postcode NULLS FIRST, city NULLS FIRST, country_code NULLS FIRST,
                                          country_name NULLS FIRST, delivery_country NULLS FIRST,
                                          incoterm NULLS FIRST, incoterm_city NULLS FIRST, regime NULLS FIRST) AS position
    FROM lines
),
labels AS (
    SELECT shipment_id, string_agg(DISTINCT master_bill, ', ' ORDER BY master_bill) AS master_bill_label
    FROM lines GROUP BY shipment_id
),
profile AS (
    SELECT shipment_id, vat_no,
        {'consignee': consignee, 'eori': eori, 'street': street, 'postcode': postcode,
         'city': city, 'country_code': country_code, 'country_name': country_name,
         'delivery_country': delivery_country, 'incoterm': incoterm,
         'incoterm_city': incoterm_city, 'regime': regime} AS p
    FROM positions WHERE position = 1
),
sender_by_shipment AS (
    SELECT p.shipment_id, p.sender_id, one.sender_name, one.sender_street, one.sender_city,
           one.sender_postcode, one.sender_country
    FROM shipment_params p
    LEFT JOIN (
        SELECT sender_id,
               first(sender_name ORDER BY sender_name NULLS FIRST, sender_street NULLS FIRST,
                     sender_city NULLS FIRST, sender_postcode NULLS FIRST, sender_country NULLS FIRST) AS sender_name,
               first(sender_street ORDER BY sender_name NULLS FIRST, sender_street NULLS FIRST,
                     sender_city NULLS FIRST, sender_postcode NULLS FIRST, sender_country NULLS FIRST) AS sender_street,
               first(sender_city ORDER BY sender_name NULLS FIRST, sender_street NULLS FIRST,
                     sender_city NULLS FIRST, sender_postcode NULLS FIRST, sender_country NULLS FIRST) AS sender_city,
               first(sender_postcode ORDER BY sender_name NULLS FIRST, sender_street NULLS FIRST,
                     sender_city NULLS FIRST, sender_postcode NULLS FIRST, sender_country NULLS FIRST) AS sender_postcode,
               first(sender_country ORDER BY sender_name NULLS FIRST, sender_street NULLS FIRST,
                     sender_city NULLS FIRST, sender_postcode NULLS FIRST, sender_country NULLS FIRST) AS sender_country
        FROM senders_loaded GROUP BY sender_id
    ) one ON p.sender_id = one.sender_id
)
,
-- Tariff refresh.  The audit date is the jobs' default, 2025-01-31.
page_codes AS (
    SELECT
        CASE WHEN NOT regexp_full_match(regexp_replace(trim(hs_code), '\.0$', ''), '[0-9]+') THEN NULL
             WHEN length(regexp_replace(trim(hs_code), '\.0$', '')) > 10
                 THEN substr(regexp_replace(trim(hs_code), '\.0$', ''), 1, 10)
             WHEN length(regexp_replace(trim(hs_code), '\.0$', '')) = 9
                 THEN '0' || regexp_replace(trim(hs_code), '\.0$', '')
             ELSE regexp_replace(trim(hs_code), '\.0$', '') END AS hs_code,
        fetched_on, html
    FROM tariff_pages
),
pages_latest AS (
    SELECT * FROM page_codes
    WHERE hs_code IS NOT NULL AND fetched_on <= DATE '2025-01-31'
    QUALIFY row_number() OVER (PARTITION BY hs_code ORDER BY fetched_on DESC, html DESC) = 1
),
page_fields AS (
    SELECT hs_code, fetched_on,
        CASE WHEN regexp_matches(html, '(?s)<span[^>]*class="[^"]*\bsmaller-title\b[^"]*"[^>]*>(.*?)</span>')
             THEN replace(regexp_replace(regexp_extract(html, '(?s)<span[^>]*class="[^"]*\bsmaller-title\b[^"]*"[^>]*>(.*?)</span>', 1), '<[^>]*>', '', 'g'), ' ', '') END AS title_code,
        CASE WHEN regexp_matches(html, '(?s)<ul[^>]*class="[^"]*\bnostyle\b[^"]*"[^>]*>(.*?)</ul>')
             THEN replace(replace(regexp_replace(regexp_extract(html, '(?s)<ul[^>]*class="[^"]*\bnostyle\b[^"]*"[^>]*>(.*?)</ul>', 1), '<[^>]*>', '', 'g'), chr(10), ''), repeat(' ', 35), ' /') END AS description,
        CASE WHEN regexp_matches(html, '(?s)<table[^>]*class="[^"]*\btable-nopadding\b[^"]*"[^>]*>(.*?)</table>')
             THEN replace(regexp_replace(replace(regexp_replace(regexp_extract(html, '(?s)<table[^>]*class="[^"]*\btable-nopadding\b[^"]*"[^>]*>(.*?)</table>', 1), '<[^>]*>', '', 'g'), chr(10), ''), '^\s+|\s+$', '', 'g'), 'Footnotes:', '') END AS footnotes,
        CASE WHEN regexp_matches(html, '(?s)<table[^>]*class="[^"]*\btable-nopadding\b[^"]*\bbottom-aligned\b[^"]*"[^>]*>(.*?)</table>')
             THEN replace(regexp_replace(replace(regexp_replace(regexp_extract(html, '(?s)<table[^>]*class="[^"]*\btable-nopadding\b[^"]*\bbottom-aligned\b[^"]*"[^>]*>(.*?)</table>', 1), '<[^>]*>', '', 'g'), chr(10), ''), '^\s+|\s+$', '', 'g'), 'Supplementary unit:', '') END AS supplementary_unit
    FROM pages_latest
),
page_blocks AS (
    SELECT hs_code, fetched_on, CAST(i AS INTEGER) AS block_no,
           string_split(regexp_replace(block, '<[^>]*>', '', 'g'), chr(10)) AS t
    FROM (
        SELECT hs_code, fetched_on, unnest(l) AS block, generate_subscripts(l, 1) AS i
        FROM (SELECT hs_code, fetched_on,
                     regexp_extract_all(html, '(?s)<div[^>]*class="[^"]*\bmeas-header\b[^"]*"[^>]*>(.*?)</div>', 1) AS l
              FROM pages_latest) x
    ) y
),
page_measures AS (
    SELECT hs_code, fetched_on, block_no, t[1] AS block_type, CAST(m + 1 AS INTEGER) AS measure_no,
           trim(t[20 + 20 * m] || '  ' || t[21 + 20 * m]) AS area,
           trim(t[22 + 20 * m] || '  ' || t[23 + 20 * m]) AS measure_type,
           trim(t[24 + 20 * m] || '  ' || t[25 + 20 * m]) AS rate
    FROM (SELECT *, unnest(range(CASE WHEN len(t) >= 39 THEN (len(t) - 19) // 20 ELSE 0 END)) AS m
          FROM page_blocks) z
),
facts AS (
    SELECT p.hs_code,
        (SELECT arg_min(rate, block_no * 1000000 + measure_no) FROM page_measures m
          WHERE m.hs_code = p.hs_code AND trim(block_type) = 'Tariff measures'
            AND measure_type = 'Third country duty') AS duty,
        coalesce((SELECT bool_or(area = 'CN - China') FROM page_measures m WHERE m.hs_code = p.hs_code), false)
            AS anti_dumping
    FROM pages_latest p
),
stat_rows AS (
    SELECT cn8, CAST(i AS INTEGER) AS row_no, r->>'country' AS country,
           json_extract_string(r, '$.samples."2021".importValue') AS value_text,
           json_extract_string(r, '$.samples."2021".importQuantity') AS quantity_text
    FROM (
        SELECT cn8, unnest(CAST(json_extract(body, '$.rows') AS JSON[])) AS r,
               generate_subscripts(CAST(json_extract(body, '$.rows') AS JSON[]), 1) AS i
        FROM trade_stats_raw
        WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.rows') = 'ARRAY' ELSE false END
    ) s
),
stat_rows_repaired AS (
    SELECT *,
        CASE WHEN NOT contains(trim(value_text), '.')
                 THEN CASE WHEN regexp_full_match(trim(value_text), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(value_text) AS DOUBLE) END
             WHEN length(regexp_extract(trim(value_text), '\.([^.]*)$', 1)) BETWEEN 1 AND 3
                 THEN CASE WHEN regexp_full_match(replace(trim(value_text), '.', ''), '[+-]?[0-9]+')
                           THEN TRY_CAST(replace(trim(value_text), '.', '') AS DOUBLE)
                                * pow(10, 3 - length(regexp_extract(trim(value_text), '\.([^.]*)$', 1))) END
             ELSE CASE WHEN regexp_full_match(trim(value_text), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(value_text) AS DOUBLE) END
        END AS import_value,
        CASE WHEN NOT contains(trim(quantity_text), '.')
                 THEN CASE WHEN regexp_full_match(trim(quantity_text), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(quantity_text) AS DOUBLE) END
             WHEN length(regexp_extract(trim(quantity_text), '\.([^.]*)$', 1)) BETWEEN 1 AND 3
                 THEN CASE WHEN regexp_full_match(replace(trim(quantity_text), '.', ''), '[+-]?[0-9]+')
                           THEN TRY_CAST(replace(trim(quantity_text), '.', '') AS DOUBLE)
                                * pow(10, 3 - length(regexp_extract(trim(quantity_text), '\.([^.]*)$', 1))) END
             ELSE CASE WHEN regexp_full_match(trim(quantity_text), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(quantity_text) AS DOUBLE) END
        END AS import_quantity
    FROM stat_rows
),
bench AS (
    SELECT t.cn8,
        CASE WHEN NOT resolved THEN NULL
             WHEN n_rows = 0 OR q = 0 THEN 0.0
             ELSE round_even(v / q * 100, 0) / 100 END AS benchmark_eur_kg,
        resolved
    FROM (
        SELECT r.cn8,
               coalesce(CASE WHEN json_valid(r.body) THEN json_type(r.body, '$.rows') = 'ARRAY' END, false)
                   AND NOT coalesce(a.bad, false) AS resolved,
               coalesce(a.n_rows, 0) AS n_rows, a.v, a.q
        FROM trade_stats_raw r
        LEFT JOIN (SELECT cn8, count(*) AS n_rows, sum(import_value) AS v, sum(import_quantity) AS q,
                          bool_or(import_value IS NULL OR import_quantity IS NULL) AS bad
                   FROM stat_rows_repaired GROUP BY cn8) a USING (cn8)
    ) t
),
missing AS (
    SELECT DISTINCT hs_code, substr(hs_code, 1, 8) AS cn8 FROM candidates
    WHERE hs_code IS NOT NULL AND hs_code NOT IN (SELECT hs_code FROM tariff_loaded WHERE hs_code IS NOT NULL)
),
new_rows AS (
    SELECT m.hs_code, f.duty, b.benchmark_eur_kg, f.anti_dumping, p.description AS description_en,
           tr.description_zh, DATE '2025-01-31' AS looked_up_on, '' AS link
    FROM missing m
    JOIN page_fields p ON p.hs_code = m.hs_code
        AND p.title_code IS NOT NULL AND p.description IS NOT NULL
        AND p.footnotes IS NOT NULL AND p.supplementary_unit IS NOT NULL
    JOIN facts f ON f.hs_code = m.hs_code AND f.duty IS NOT NULL
    JOIN translations tr ON tr.description_en = p.description
    JOIN bench b ON b.cn8 = m.cn8 AND b.resolved
),
refreshed AS (
    SELECT hs_code, duty, benchmark_eur_kg, anti_dumping, description_en, description_zh, looked_up_on, link
    FROM tariff_loaded
    UNION ALL
    SELECT * FROM new_rows
),
detail AS (
    SELECT c.shipment_id, c.waybill, c.hs_code, c.value_per_kg, c.name_en, c.name_zh, t.duty,
           t.benchmark_eur_kg, t.anti_dumping, t.description_en, t.description_zh, t.looked_up_on, t.link,
           c.value_per_kg - t.benchmark_eur_kg AS gap, c.value_per_kg - t.benchmark_eur_kg < 0 AS undervalued
    FROM candidates c LEFT JOIN refreshed t ON c.hs_code = t.hs_code
)
,
freight AS (
    SELECT hg.shipment_id, hg.vat_no, fee.fee, hg.house_gross_kg, sg.shipment_gross_kg,
           CAST(round_even(fee.fee * (CASE WHEN CAST(sg.shipment_gross_kg AS DOUBLE) <> 0
                THEN CAST(hg.house_gross_kg AS DOUBLE) / CAST(sg.shipment_gross_kg AS DOUBLE) END), 0) AS BIGINT) AS freight
    FROM (SELECT shipment_id, vat_no, CAST(sum(gross_kg) AS DECIMAL(38,3)) AS house_gross_kg
          FROM lines GROUP BY shipment_id, vat_no) hg
    JOIN (SELECT shipment_id, CAST(sum(gross_kg) AS DECIMAL(38,3)) AS shipment_gross_kg
          FROM lines GROUP BY shipment_id) sg USING (shipment_id)
    JOIN (SELECT s.shipment_id,
                 coalesce(CASE WHEN regexp_full_match(trim(p.freight_text), '[+-]?[0-9]+(\.[0-9]+)?')
                               THEN TRY_CAST(trim(p.freight_text) AS DOUBLE) END, 1300.0) AS fee
          FROM (SELECT DISTINCT shipment_id FROM lines) s LEFT JOIN shipment_params p USING (shipment_id)) fee
        USING (shipment_id)
),
house_tot AS (
    SELECT shipment_id, vat_no, CAST(sum(quantity) AS BIGINT) AS quantity,
           CAST(sum(line_value) AS DECIMAL(38,4)) AS value,
           CAST(sum(CAST(net_kg AS DECIMAL(38,2))) AS DOUBLE) AS net_kg,
           CAST(sum(gross_kg) AS DECIMAL(38,3)) AS gross_kg,
           count(DISTINCT carton_id) AS cartons, count(DISTINCT hs_code) AS hs_codes
    FROM lines GROUP BY shipment_id, vat_no
),
header AS (
    SELECT p.shipment_id, p.vat_no, n.house_no,
           b.master_bill_label || ' - ' || CAST(n.house_no AS VARCHAR) AS reference,
           'HBL - ' || b.master_bill_label || ' - ' || CAST(n.house_no AS VARCHAR) AS invoice_no,
           b.master_bill_label || '-HBL-' || CAST(n.house_no AS VARCHAR) AS house_bill,
           b.master_bill_label,
           strftime(DATE '2025-01-31', '%d/%m/%Y') AS invoice_date, 'EUR' AS currency,
           s.sender_name, s.sender_street,
           coalesce(s.sender_city, '') || ' ' || coalesce(s.sender_postcode, '') || ' ' || coalesce(s.sender_country, '') AS sender_line2,
           p.p.consignee AS consignee, p.p.eori AS eori, p.p.street AS consignee_street,
           coalesce(p.p.city, '') || ' ' || coalesce(p.p.postcode, '') || ' ' || coalesce(p.p.country_name, '') AS consignee_line2,
           p.p.incoterm AS incoterm, p.p.incoterm_city AS incoterm_city,
           p.p.delivery_country AS delivery_country, p.p.regime AS regime
    FROM profile p
    JOIN house_numbers n USING (shipment_id, vat_no)
    JOIN labels b USING (shipment_id)
    LEFT JOIN sender_by_shipment s USING (shipment_id)
),
tariff_now AS (
    SELECT * FROM refreshed WHERE hs_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hs_code
        ORDER BY looked_up_on DESC NULLS LAST, duty DESC NULLS LAST, benchmark_eur_kg DESC NULLS LAST,
                 anti_dumping DESC NULLS LAST, description_en DESC NULLS LAST,
                 description_zh DESC NULLS LAST, link DESC NULLS LAST) = 1
),
lines_bench AS (
    SELECT l.*, coalesce(l.value_per_kg < t.benchmark_eur_kg, false) AS is_under,
           coalesce(t.anti_dumping, false) AS is_dumping, t.benchmark_eur_kg AS bench_now
    FROM lines l LEFT JOIN tariff_now t USING (hs_code)
)
