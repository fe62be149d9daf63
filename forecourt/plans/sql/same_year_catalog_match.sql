WITH best AS (
    SELECT * FROM $similar_keys SEMI JOIN $catalog_collapse USING (llave_catalogo)
    WHERE score >= 82 AND string_split(ad_key, ' ')[-1] = string_split(llave_catalogo, ' ')[-1]
    QUALIFY row_number() OVER (PARTITION BY ad_key ORDER BY score DESC, llave_catalogo) = 1
)
SELECT id, llave_aviso, best.llave_catalogo, score AS score_match,
    best.llave_catalogo IS DISTINCT FROM f.llave_catalogo AS changed
FROM $fuzzy_catalog_match f LEFT JOIN best ON ad_key = llave_aviso
