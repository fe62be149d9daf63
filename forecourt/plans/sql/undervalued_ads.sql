WITH compared AS (
    SELECT id, marca, modelo, anio, precio_clp,
        count(*) OVER peers AS n_peers, median(precio_clp::DOUBLE) OVER peers AS peer_median,
        row_number() OVER (PARTITION BY marca, modelo, anio ORDER BY precio_clp, id) AS place
    FROM warehouse_ads
    WHERE modelo IS NOT NULL AND marca <> 'Otra'
    WINDOW peers AS (PARTITION BY marca, modelo, anio)
)
SELECT * EXCLUDE (place), (peer_median - precio_clp) / peer_median AS discount, place
FROM compared
WHERE precio_clp < peer_median
