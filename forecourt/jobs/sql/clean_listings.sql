SELECT * EXCLUDE (failed_step) REPLACE (
    round_even(precio_clp, 0)::BIGINT AS precio_clp,
    round_even(anio, 0)::BIGINT AS anio,
    round_even(kilometraje, 0)::BIGINT AS kilometraje,
    round_even(edad_auto, 0)::BIGINT AS edad_auto,
    if(count(*) OVER (PARTITION BY marca) < 30, 'Otra', marca) AS marca
)
FROM $judged_records
WHERE failed_step IS NULL
