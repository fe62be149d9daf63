SELECT j.line_no, j.detail_line_no, j.id, j.titulo, l.precio_clp, l.anio, j.combustible,
    l.transmision, l.kilometraje, j.vendedor, l.region, j.destacado, j.url, l.fecha_scraping,
    d.fecha_publicacion, d.comuna, d.marca, d.modelo, d.empresa, j.direccion, j.tipo_vendedor,
    d.descripcion, l.edad_auto
FROM $join_listing_detail j
JOIN $parse_listing_fields l ON l.line_no = j.line_no
LEFT JOIN $parse_detail_fields d ON d.line_no = j.detail_line_no
