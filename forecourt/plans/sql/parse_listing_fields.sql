WITH texts AS (
    SELECT *,
        regexp_replace(anio, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS year_text,
        regexp_replace(kilometraje, '[''.,\s\p{Z}kKmM]', '', 'g') AS km_text,
        '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' AS number_pattern,
        if(regexp_full_match(year_text, number_pattern), TRY_CAST(year_text AS DOUBLE), NULL) AS model_year
    FROM $listing_cells
)
SELECT line_no, id,
    TRY_CAST(regexp_replace(regexp_replace(precio_clp, '(?s)-[0-9,.]+%.*', ''), '[^0-9]', '', 'g') AS DOUBLE)
        AS precio_clp,
    model_year AS anio,
    2026 - model_year AS edad_auto,
    if(regexp_full_match(km_text, number_pattern), TRY_CAST(km_text AS DOUBLE), NULL) AS kilometraje,
    if(regexp_full_match(fecha_scraping, '\d{4}-\d\d-\d\d'), TRY_CAST(fecha_scraping AS DATE), NULL)
        AS fecha_scraping,
    if(transmision = '5+', 'Otros', transmision) AS transmision,
    coalesce(nombre, region) AS region
FROM texts LEFT JOIN crawl_regions ON slug = region
