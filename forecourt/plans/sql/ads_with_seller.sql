SELECT *,
    lower(regexp_replace(tipo_vendedor, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS seller_type,
    (seller_type IS DISTINCT FROM 'particular')::INT AS not_private,
    coalesce(seller_type <> 'particular', false)::INT AS known_not_private,
    (seller_type IS NOT DISTINCT FROM 'profesional')::INT AS professional,
    ln(precio_clp) AS log_precio
FROM warehouse_ads
