WITH best AS (
    SELECT * FROM $similar_keys SEMI JOIN $catalog_collapse USING (llave_catalogo)
    WHERE score >= 82
    QUALIFY row_number() OVER (PARTITION BY ad_key ORDER BY score DESC, llave_catalogo) = 1
)
SELECT id, llave_aviso, llave_catalogo, score AS score_match,
    CASE WHEN score >= 85 THEN 1 WHEN score < 85 THEN 2 END AS match_pass
FROM $ad_match_keys LEFT JOIN best ON ad_key = llave_aviso
