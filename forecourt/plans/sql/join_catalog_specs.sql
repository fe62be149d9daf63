SELECT id, f.llave_catalogo, c.* EXCLUDE (llave_catalogo)
FROM $fuzzy_catalog_match f LEFT JOIN $catalog_collapse c ON c.llave_catalogo = f.llave_catalogo
