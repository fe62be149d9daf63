SELECT line_no, id,
    if(regexp_full_match(fecha_publicacion, '\d{1,2}/\d{1,2}/\d{4}'),
       try_strptime(fecha_publicacion, '%d/%m/%Y')::DATE, NULL) AS fecha_publicacion,
    (SELECT titled FROM $titled_names WHERE original = d.marca) AS marca,
    (SELECT titled FROM $titled_names WHERE original = d.modelo) AS modelo,
    (SELECT titled FROM $titled_names WHERE original = d.comuna) AS comuna,
    coalesce(empresa, 'Particular') AS empresa,
    coalesce(descripcion, '') AS descripcion
FROM $detail_cells d
