WITH keyed AS (
    SELECT *, unnest([false, true]) AS is_bare,
        unnest([marca_norm, marca_bare]) || ' ' || modelo_norm || ' ' || coalesce(anio::VARCHAR, 'nan')
            AS llave_catalogo
    FROM $catalog_rows
), counted AS (
    SELECT *,
        count(tipo) OVER (PARTITION BY is_bare, llave_catalogo, tipo) AS n_body,
        count(traccion) OVER (PARTITION BY is_bare, llave_catalogo, traccion) AS n_drive,
        count(combustible) OVER (PARTITION BY is_bare, llave_catalogo, combustible) AS n_fuel,
        count(transmision) OVER (PARTITION BY is_bare, llave_catalogo, transmision) AS n_gearbox
    FROM keyed
)
SELECT is_bare, llave_catalogo,
    first(tipo ORDER BY n_body DESC, tipo) AS tipo_carroceria,
    median(cilindrada_cc) AS cilindrada_cc, median(potencia_hp) AS potencia_hp,
    first(traccion ORDER BY n_drive DESC, traccion) AS traccion,
    median(puertas) AS puertas,
    first(combustible ORDER BY n_fuel DESC, combustible) AS combustible_catalogo,
    first(transmision ORDER BY n_gearbox DESC, transmision) AS transmision_catalogo,
    count(DISTINCT codigo) AS n_versiones
FROM counted
GROUP BY is_bare, llave_catalogo
