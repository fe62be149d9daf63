SELECT m.* REPLACE (
    coalesce(m.tipo_carroceria, c.tipo_carroceria) AS tipo_carroceria,
    coalesce(m.cilindrada_cc, c.cilindrada_cc) AS cilindrada_cc,
    coalesce(m.potencia_hp, c.potencia_hp) AS potencia_hp,
    coalesce(m.traccion, c.traccion) AS traccion,
    coalesce(m.puertas, c.puertas) AS puertas,
    r.score_match AS score_match,
    (r.score_match IS NOT NULL)::INT AS match_confirmado,
    r.llave_catalogo AS llave_catalogo
)
FROM $model_table_build m
JOIN $alias_rescue_match r ON r.id = m.id
LEFT JOIN $catalog_collapse_bare_brands c ON c.llave_catalogo = r.llave_catalogo
