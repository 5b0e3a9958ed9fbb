SELECT DISTINCT value_text,
    CASE WHEN NOT contains(trim(value_text), '.')
             THEN CASE WHEN regexp_full_match(trim(value_text), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(value_text) AS DOUBLE) END
         WHEN length(regexp_extract(trim(value_text), '\.([^.]*)$', 1)) BETWEEN 1 AND 3
             THEN CASE WHEN regexp_full_match(replace(trim(value_text), '.', ''), '[+-]?[0-9]+')
                       THEN TRY_CAST(replace(trim(value_text), '.', '') AS DOUBLE)
                            * pow(10, 3 - length(regexp_extract(trim(value_text), '\.([^.]*)$', 1))) END
         ELSE CASE WHEN regexp_full_match(trim(value_text), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(value_text) AS DOUBLE) END
    END AS repaired
FROM (
    SELECT unnest([json_extract_string(s.value, '$.importValue'), json_extract_string(s.value, '$.importQuantity')]) AS value_text
    FROM (SELECT unnest(CAST(json_extract(body, '$.rows') AS JSON[])) AS r FROM trade_stats_raw
          WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.rows') = 'ARRAY' ELSE false END) x,
         json_each(x.r, '$.samples') s
) y
WHERE value_text IS NOT NULL
