WITH lists AS (
    SELECT 'dearest' AS list_name, 20 AS kept, -precio_clp AS sort_key, * FROM warehouse_ads
        WHERE precio_clp > 50000000
    UNION ALL SELECT 'most_driven', 10, -kilometraje, * FROM warehouse_ads
    UNION ALL SELECT 'oldest', 10, anio, * FROM warehouse_ads WHERE anio < 2000
    UNION ALL SELECT 'barely_driven', 10, id, * FROM warehouse_ads WHERE kilometraje BETWEEN 1 AND 499
)
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY sort_key, id))::INT AS place,
    id, marca, modelo, anio, precio_clp, kilometraje, url
FROM lists
QUALIFY place <= kept
