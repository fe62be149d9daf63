SELECT *, n_null_codes + n_repeated_codes = 0 AS code_is_key FROM (
    SELECT count(*) AS n_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM $catalog_cells)) AS n_duplicate_rows,
        count(*) - count(codigo) AS n_null_codes,
        count(DISTINCT codigo) AS n_codes,
        (SELECT count(codigo) FROM (SELECT codigo FROM spec_catalog GROUP BY 1 HAVING count(*) > 1))
            AS n_repeated_codes,
        (SELECT count(codigo) FROM (
            SELECT codigo FROM (SELECT DISTINCT * FROM $catalog_cells) GROUP BY 1 HAVING count(*) > 1
        )) AS n_conflicting_codes
    FROM spec_catalog
)
