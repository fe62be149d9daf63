WITH cells AS (
    FROM (UNPIVOT (SELECT region, anio, combustible, transmision FROM $listing_cells)
        ON COLUMNS(*) INTO NAME column_name VALUE category)
    UNION ALL
    FROM (UNPIVOT (SELECT marca, comuna, tipo_vendedor, "error" FROM $detail_cells)
        ON COLUMNS(*) INTO NAME column_name VALUE category)
)
SELECT column_name, category, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS "share",
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS place
FROM cells
GROUP BY column_name, category
