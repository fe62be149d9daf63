SELECT id, anio, b.normal AS marca_norm, m.normal AS plain_model,
    regexp_replace(m.normal, '([a-z]) ([0-9])', '\1\2', 'g') AS model
FROM warehouse_ads
JOIN $normalized_names b ON b.original = marca
JOIN $normalized_names m ON m.original IS NOT DISTINCT FROM modelo
WHERE anio >= 2005
