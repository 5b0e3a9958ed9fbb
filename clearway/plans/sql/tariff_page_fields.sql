SELECT p.hs_code, p.fetched_on, f.title_code, f.description, f.footnotes, f.supplementary_unit,
       f.title_code IS NOT NULL AND f.description IS NOT NULL AND f.footnotes IS NOT NULL
           AND f.supplementary_unit IS NOT NULL AS complete
FROM tariff_pages p,
LATERAL (
    SELECT
        CASE WHEN regexp_matches(p.html, '(?s)<span[^>]*class="[^"]*\bsmaller-title\b[^"]*"[^>]*>(.*?)</span>')
             THEN replace(regexp_replace(regexp_extract(p.html, '(?s)<span[^>]*class="[^"]*\bsmaller-title\b[^"]*"[^>]*>(.*?)</span>', 1), '<[^>]*>', '', 'g'), ' ', '') END AS title_code,
        CASE WHEN regexp_matches(p.html, '(?s)<ul[^>]*class="[^"]*\bnostyle\b[^"]*"[^>]*>(.*?)</ul>')
             THEN replace(replace(regexp_replace(regexp_extract(p.html, '(?s)<ul[^>]*class="[^"]*\bnostyle\b[^"]*"[^>]*>(.*?)</ul>', 1), '<[^>]*>', '', 'g'), chr(10), ''), repeat(' ', 35), ' /') END AS description,
        CASE WHEN regexp_matches(p.html, '(?s)<table[^>]*class="[^"]*\btable-nopadding\b[^"]*"[^>]*>(.*?)</table>')
             THEN replace(regexp_replace(replace(regexp_replace(regexp_extract(p.html, '(?s)<table[^>]*class="[^"]*\btable-nopadding\b[^"]*"[^>]*>(.*?)</table>', 1), '<[^>]*>', '', 'g'), chr(10), ''), '^\s+|\s+$', '', 'g'), 'Footnotes:', '') END AS footnotes,
        CASE WHEN regexp_matches(p.html, '(?s)<table[^>]*class="[^"]*\btable-nopadding\b[^"]*\bbottom-aligned\b[^"]*"[^>]*>(.*?)</table>')
             THEN replace(regexp_replace(replace(regexp_replace(regexp_extract(p.html, '(?s)<table[^>]*class="[^"]*\btable-nopadding\b[^"]*\bbottom-aligned\b[^"]*"[^>]*>(.*?)</table>', 1), '<[^>]*>', '', 'g'), chr(10), ''), '^\s+|\s+$', '', 'g'), 'Supplementary unit:', '') END AS supplementary_unit
) f
