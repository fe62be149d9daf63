SELECT llave_aviso, words[1] AS first_word, coalesce(array_to_string(words[2:-2], ' '), '') AS middle_words,
    words[-1] AS last_word, n_ads
FROM (
    SELECT llave_aviso, regexp_extract_all(llave_aviso, '[^ ]+') AS words, count(*) AS n_ads
    FROM $fuzzy_catalog_match WHERE llave_catalogo IS NULL GROUP BY llave_aviso
)
