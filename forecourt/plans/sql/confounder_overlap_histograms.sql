WITH measures AS (
    SELECT unnest(['anio', 'kilometraje', 'log_precio', 'log_precio']) AS measure_name,
        unnest([40, 40, 40, 50]) AS n_bins, not_private AS es_automotora,
        unnest([anio, kilometraje, log_precio, log_precio]) AS x
    FROM $ads_with_seller
), spans AS (
    SELECT measure_name, n_bins, es_automotora, list(x) AS xs,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM measures GROUP BY ALL
)
SELECT measure_name, n_bins, es_automotora, bin_no,
    lo + bin_no * (hi - lo) / n_bins AS bin_low, lo + (bin_no + 1) * (hi - lo) / n_bins AS bin_high,
    len(list_filter(xs, lambda x: least(floor(n_bins * (x - lo) / (hi - lo)), n_bins - 1) = bin_no)) AS n,
    n / len(xs) / ((hi - lo) / n_bins) AS density
FROM (SELECT *, unnest(range(n_bins))::INT AS bin_no FROM spans)
