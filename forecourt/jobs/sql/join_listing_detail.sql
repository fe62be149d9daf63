SELECT l.line_no, d.line_no AS detail_line_no, l.id, titulo, precio_clp, anio, combustible,
    transmision, kilometraje, vendedor, region, destacado, url, fecha_scraping,
    d.* EXCLUDE (line_no, id)
FROM $listing_cells l LEFT JOIN $detail_cells d ON l.id = d.id
