SELECT id, marca_norm || ' ' || coalesce(
    (SELECT arg_min(destino, rule_no) FROM model_rules r WHERE r.marca_norm = a.marca_norm
        AND kind = 'alias' AND (model = patron OR starts_with(model, patron || ' '))),
    model) || ' ' || anio AS retry_key
FROM $ad_spellings a
