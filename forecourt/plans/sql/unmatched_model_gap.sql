WITH unmatched AS (
    SELECT marca_norm, plain_model AS modelo_norm, true AS is_ad
    FROM $ad_spellings JOIN $fuzzy_catalog_match USING (id)
    WHERE llave_catalogo IS NULL
)
SELECT marca_norm, modelo_norm, count(*) FILTER (is_ad) AS n_unmatched_ads,
    count(*) FILTER (NOT is_ad) AS n_catalog_rows
FROM (
    SELECT * FROM unmatched
    UNION ALL
    SELECT marca_bare, modelo_norm, false FROM $catalog_rows WHERE marca_bare IN (SELECT marca_norm FROM unmatched)
)
GROUP BY marca_norm, modelo_norm
