SELECT stage, count(id) AS n_rows, 29 AS n_columns,
    100 * avg(match_confirmado) AS pct_matched, 100 * avg(es_automotora) AS pct_dealers,
    avg(log_precio) AS mean_log_precio, min(anio) AS anio_min, max(anio) AS anio_max,
    n_rows - count(tipo_carroceria) AS null_carroceria, n_rows - count(cilindrada_cc) AS null_cilindrada,
    n_rows - count(potencia_hp) AS null_potencia, n_rows - count(traccion) AS null_traccion,
    n_rows - count(puertas) AS null_puertas
FROM (SELECT unnest(['built', 'rescued']) AS stage)
LEFT JOIN (
    SELECT 'built' AS stage, * FROM $model_table_build UNION ALL SELECT 'rescued', * FROM $model_table_rescue
) USING (stage)
GROUP BY stage
