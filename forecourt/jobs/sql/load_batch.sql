SELECT * EXCLUDE (line_no, detail_line_no) REPLACE (nullif(descripcion, '') AS descripcion)
FROM $clean_listings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC, detail_line_no DESC) = 1
