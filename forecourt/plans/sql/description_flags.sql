SELECT id,
    regexp_matches(words, 'garant|certificad')::INT AS tiene_garantia,
    regexp_matches(words, '(unico|primer) due[nñ]o')::INT AS unico_dueno,
    regexp_matches(words, 'al d[ií]a')::INT AS al_dia,
    regexp_matches(words, 'impecable|como nuevo|sin rayones|sin choque')::INT AS flag_impecable
FROM (SELECT id, lower(coalesce(descripcion, '')) AS words FROM warehouse_ads)
