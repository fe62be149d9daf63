SELECT id, url, fecha_scraping, precio_clp, log_precio, known_not_private AS es_automotora, anio,
    edad_auto, kilometraje, marca, modelo, region, comuna, combustible, transmision,
    s.* EXCLUDE (id), d.* EXCLUDE (id), score_match, (score_match IS NOT NULL)::INT AS match_confirmado,
    n_versiones, llave_aviso, f.llave_catalogo
FROM $ads_with_seller
JOIN $fuzzy_catalog_match f USING (id)
JOIN $join_catalog_specs USING (id)
JOIN $impute_specs s USING (id)
JOIN $description_flags d USING (id)
