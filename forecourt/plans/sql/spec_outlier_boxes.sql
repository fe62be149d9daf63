WITH measures AS (
    UNPIVOT (SELECT cilindrada_cc, potencia_hp FROM $model_table_rescue)
    ON COLUMNS(*) INTO NAME measure_name VALUE x
), boxes AS (
    SELECT measure_name, count(*) AS n, quantile_cont(x, 0.25) AS q1, median(x) AS "median",
        quantile_cont(x, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM measures GROUP BY measure_name
)
SELECT measure_name, n, q1, "median", q3,
    least(q1, min(x) FILTER (x >= low)) AS whisker_low,
    greatest(q3, max(x) FILTER (x <= high)) AS whisker_high,
    count(*) FILTER (x < low OR x > high) AS n_outliers, max(x) AS maximum
FROM boxes JOIN measures USING (measure_name)
GROUP BY measure_name, n, q1, "median", q3
