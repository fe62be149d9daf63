SELECT *,
    (SELECT count(*) FROM $catalog_rows c WHERE c.marca_norm = a.marca_norm) AS n_catalog_rows,
    (SELECT count(*) FROM $catalog_rows c WHERE c.marca_bare = a.marca_norm) AS n_bare_rows
FROM (
    SELECT normal AS marca_norm, count(*) AS n_ads
    FROM warehouse_ads JOIN $normalized_names ON original = marca
    GROUP BY normal
) a
