-- The same fills for both starting points: before the rescue (erasing ungrouped power) and after it.
WITH known AS (
    SELECT false AS after_rescue, id, tipo_carroceria AS body, cilindrada_cc AS cc,
        if(tipo_carroceria IS NULL OR cilindrada_cc IS NULL, NULL, potencia_hp) AS hp,
        traccion AS drive, puertas AS doors
    FROM $join_catalog_specs
    UNION ALL
    SELECT true, id, tipo_carroceria, cilindrada_cc, potencia_hp, traccion, puertas
    FROM $alias_rescue_match r LEFT JOIN $collapsed_catalogs c
        ON c.llave_catalogo = r.llave_catalogo AND is_bare = (outcome = 'rescued')
), first_fills AS (
    SELECT *,
        coalesce(hp, if(body IS NULL OR cc IS NULL, NULL,
            median(hp) OVER (PARTITION BY after_rescue, marca_norm, body, cc))) AS hp1,
        coalesce(cc, median(cc) OVER (PARTITION BY after_rescue, marca_norm, modelo_norm)) AS cc1,
        count(drive) OVER (PARTITION BY after_rescue, marca_norm, modelo_norm, drive) AS n_drive,
        count(body) OVER (PARTITION BY after_rescue, marca_norm, body) AS n_body
    FROM known JOIN $ad_match_keys USING (id)
), second_fills AS (
    SELECT *,
        coalesce(hp1, if(body IS NULL, NULL, median(hp1) OVER (PARTITION BY after_rescue, marca_norm, body))) AS hp2,
        coalesce(drive, (min({'n': -n_drive, 'v': drive})
            OVER (PARTITION BY after_rescue, marca_norm, modelo_norm)).v, '4x2 (2WD)') AS traccion,
        coalesce(body, (min({'n': -n_body, 'v': body})
            OVER (PARTITION BY after_rescue, marca_norm)).v, 'Sedan') AS tipo_carroceria
    FROM first_fills
)
SELECT after_rescue, id, tipo_carroceria,
    coalesce(cc1, median(cc1) OVER (PARTITION BY after_rescue)) AS cilindrada_cc,
    coalesce(hp2, median(hp2) OVER (PARTITION BY after_rescue)) AS potencia_hp,
    traccion,
    coalesce(doors, median(doors) OVER (PARTITION BY after_rescue, tipo_carroceria), 4) AS puertas,
    (body IS NULL)::INT + (cc IS NULL)::INT + (hp IS NULL)::INT + (drive IS NULL)::INT + (doors IS NULL)::INT
        AS n_imputed
FROM second_fills
