WITH best AS (
    SELECT * FROM $similar_keys SEMI JOIN $catalog_collapse_bare_brands USING (llave_catalogo)
    WHERE score >= 82
    QUALIFY row_number() OVER (PARTITION BY ad_key ORDER BY score DESC, llave_catalogo) = 1
), retried AS (
    SELECT f.*, if(match_pass IS NULL, retry_key, NULL) AS retry_key
    FROM $fuzzy_catalog_match f JOIN $retry_keys USING (id)
)
SELECT id, retry_key, coalesce(r.llave_catalogo, best.llave_catalogo) AS llave_catalogo,
    coalesce(score_match, score) AS score_match,
    CASE WHEN match_pass > 0 THEN 'first' WHEN score > 0 THEN 'rescued' ELSE 'unmatched' END AS outcome
FROM retried r LEFT JOIN best ON ad_key = retry_key
