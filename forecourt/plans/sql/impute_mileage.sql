WITH by_group AS (
    SELECT *, if(marca IS NULL OR anio IS NULL, NULL,
        coalesce(kilometraje, median(kilometraje) OVER (PARTITION BY marca, anio))) AS km
    FROM $parsed_records
)
SELECT line_no, detail_line_no, id,
    coalesce(km, median(km) OVER ()) AS kilometraje,
    CASE WHEN km IS NULL THEN 'overall' WHEN g.kilometraje IS NULL THEN 'group' ELSE 'own' END AS filled_from
FROM by_group g
