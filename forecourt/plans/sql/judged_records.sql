SELECT r.* REPLACE (m.kilometraje AS kilometraje),
    CASE
        WHEN precio_clp IS NULL OR marca IS NULL THEN 1
        WHEN (precio_clp BETWEEN 1000000 AND 250000000) IS NOT TRUE THEN 2
        WHEN (m.kilometraje BETWEEN 0 AND 500000) IS NOT TRUE THEN 3
        WHEN (anio BETWEEN 1990 AND 2026) IS NOT TRUE THEN 4
    END AS failed_step
FROM $parsed_records r
JOIN $impute_mileage m ON m.line_no = r.line_no AND m.detail_line_no IS NOT DISTINCT FROM r.detail_line_no
