WITH respelled AS (
    SELECT id, anio, marca_norm, coalesce(
        (SELECT arg_min(destino, rule_no) FROM model_rules r WHERE r.marca_norm = a.marca_norm
            AND (kind = 'exact' AND model = patron OR kind = 'prefix' AND starts_with(model, patron))),
        if(EXISTS (FROM model_rules r WHERE r.marca_norm = a.marca_norm AND kind = 'version'
            AND len(words) >= 3 AND (regexp_matches(words[2], '^[0-9]') OR words[2] = patron)), words[1], model)
    ) AS modelo_norm
    FROM (SELECT *, string_split(model, ' ') AS words FROM $ad_spellings) a
)
SELECT id, marca_norm, modelo_norm, marca_norm || ' ' || modelo_norm || ' ' || anio AS llave_aviso
FROM respelled
