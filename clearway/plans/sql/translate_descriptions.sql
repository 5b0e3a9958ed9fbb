SELECT d.description AS description_en, t.description_zh
FROM (SELECT DISTINCT description FROM page_fields WHERE description IS NOT NULL) d
LEFT JOIN translations t ON t.description_en = d.description
