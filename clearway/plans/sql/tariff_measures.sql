SELECT hs_code, fetched_on, CAST(i AS INTEGER) AS block_no, t[1] AS block_type, CAST(m + 1 AS INTEGER) AS measure_no,
       trim(t[20 + 20 * m] || '  ' || t[21 + 20 * m]) AS area,
       trim(t[22 + 20 * m] || '  ' || t[23 + 20 * m]) AS measure_type,
       trim(t[24 + 20 * m] || '  ' || t[25 + 20 * m]) AS rate
FROM (
    SELECT *, unnest(range(CASE WHEN len(t) >= 39 THEN (len(t) - 19) // 20 ELSE 0 END)) AS m
    FROM (
        SELECT hs_code, fetched_on, i, string_split(regexp_replace(block, '<[^>]*>', '', 'g'), chr(10)) AS t
        FROM (SELECT hs_code, fetched_on, unnest(l) AS block, generate_subscripts(l, 1) AS i
              FROM (SELECT hs_code, fetched_on,
                           regexp_extract_all(html, '(?s)<div[^>]*class="[^"]*\bmeas-header\b[^"]*"[^>]*>(.*?)</div>', 1) AS l
                    FROM tariff_pages) a) b
    ) c
) d
