WITH documents AS (
    SELECT 'base' AS stop_list, id, coalesce(nullif(descripcion, ''), 'sin_descripcion') AS words FROM warehouse_ads
    UNION ALL SELECT 'commercial', id, descripcion FROM warehouse_ads
), occurrences AS (
    SELECT stop_list, id, unnest(regexp_extract_all(lower(words), '[\p{L}\p{N}_]{2,}')) AS term FROM documents
)
SELECT stop_list, id, term, count(*) AS tf
FROM occurrences
WHERE NOT EXISTS (FROM stop_words WHERE word = term AND kind IN ('base', stop_list))
GROUP BY ALL
