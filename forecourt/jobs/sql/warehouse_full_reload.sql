SELECT * REPLACE (
    destacado::BIGINT AS destacado,
    fecha_scraping::VARCHAR AS fecha_scraping,
    fecha_publicacion::VARCHAR AS fecha_publicacion
)
FROM $load_batch
