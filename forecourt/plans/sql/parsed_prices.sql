WITH cut AS (
    SELECT precio_clp AS price_text,
        precio_clp AS digits,
        split_part(precio_clp, '-', 1) AS first_dash,
        regexp_replace(precio_clp, '-[0-9]+%[\s\p{Z}]*$', '') AS whole_percent,
        regexp_replace(precio_clp, '(?s)-[0-9,.]+%.*', '') AS "current"
    FROM $listing_cells
)
SELECT price_text, TRY_CAST(regexp_replace(COLUMNS(* EXCLUDE (price_text)), '[^0-9]', '', 'g') AS DOUBLE)
FROM cut
