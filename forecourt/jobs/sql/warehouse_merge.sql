SELECT w.* REPLACE (
    if(b.id IS NULL, w.precio_clp, b.precio_clp) AS precio_clp,
    if(b.id IS NULL, w.kilometraje, b.kilometraje) AS kilometraje,
    if(b.id IS NULL, w.destacado, b.destacado) AS destacado
)
FROM warehouse_ads w LEFT JOIN $load_batch b ON b.id = w.id
UNION ALL
SELECT * FROM $load_batch WHERE id NOT IN (SELECT id FROM warehouse_ads)
