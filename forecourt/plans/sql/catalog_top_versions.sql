SELECT (row_number() OVER (ORDER BY count(*) DESC, marca, modelo, anio))::INT AS place,
    marca, modelo, anio, count(*) AS n_rows
FROM spec_catalog
WHERE marca IS NOT NULL AND modelo IS NOT NULL AND anio IS NOT NULL
GROUP BY marca, modelo, anio
QUALIFY place <= 20
