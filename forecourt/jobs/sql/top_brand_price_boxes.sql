WITH recent AS (
    SELECT marca, precio_clp::DOUBLE AS x FROM warehouse_ads WHERE anio >= 2010
), boxes AS (
    SELECT marca, count(*) AS n, quantile_cont(x, 0.25) AS q1, median(x) AS "median",
        quantile_cont(x, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM recent GROUP BY marca ORDER BY n DESC, marca LIMIT 5
)
SELECT marca, n, q1, "median", q3,
    least(q1, min(x) FILTER (x >= low)) AS whisker_low,
    greatest(q3, max(x) FILTER (x <= high)) AS whisker_high,
    count(*) FILTER (x < low OR x > high) AS n_outliers
FROM boxes JOIN recent USING (marca)
GROUP BY marca, n, q1, "median", q3
