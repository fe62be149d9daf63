WITH measures AS (
    SELECT not_private, unnest(['precio_clp', 'log_precio', 'kilometraje', 'anio']) AS measure_name,
        unnest([precio_clp, log_precio, kilometraje, anio]) AS x
    FROM $ads_with_seller
)
SELECT measure_name, seller_group, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, median(x) AS "median", quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (SELECT *, unnest(['all', if(not_private = 1, 'dealer', 'private')]) AS seller_group FROM measures)
GROUP BY measure_name, seller_group
