WITH shapes AS (
    SELECT es_automotora, stddev_samp(potencia_hp) * pow(count(potencia_hp), -0.2) AS bandwidth,
        min(potencia_hp) - 3 * bandwidth AS lo, max(potencia_hp) + 3 * bandwidth AS hi
    FROM $model_table_rescue GROUP BY es_automotora HAVING count(DISTINCT potencia_hp) > 1
), grid AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point_no FROM shapes)
), curves AS (
    SELECT es_automotora, point_no, x, bandwidth,
        avg(exp(-pow((x - potencia_hp) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS height
    FROM grid JOIN $model_table_rescue USING (es_automotora) GROUP BY ALL
)
SELECT * EXCLUDE (height), if(height < 1e-12, 0, height) AS density FROM curves
