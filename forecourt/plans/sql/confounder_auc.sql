WITH measures AS (
    SELECT professional, unnest(['anio', 'kilometraje', 'precio_clp']) AS measure_name,
        unnest([anio, kilometraje, precio_clp]) AS x
    FROM $ads_with_seller
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY measure_name ORDER BY x)
        + (count(*) OVER (PARTITION BY measure_name, x) - 1) / 2 AS mean_rank
    FROM measures
)
SELECT measure_name,
    count(*) FILTER (professional = 1) AS n_positive, count(*) FILTER (professional = 0) AS n_negative,
    (sum(mean_rank * professional) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0)
        AS auc,
    greatest(auc, 1 - auc) AS separation
FROM (SELECT unnest(['anio', 'kilometraje', 'precio_clp']) AS measure_name)
LEFT JOIN ranked USING (measure_name)
GROUP BY measure_name
