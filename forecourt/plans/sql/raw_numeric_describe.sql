SELECT measure_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, median(x) AS "median", quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (
    SELECT unnest(['precio_clp', 'kilometraje', 'anio']) AS measure_name,
        unnest([precio_clp, kilometraje, anio]) AS x
    FROM $parse_listing_fields
)
GROUP BY measure_name
