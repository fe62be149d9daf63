SELECT count(*) FILTER (not_private = 1) AS n_dealer, count(*) FILTER (not_private = 0) AS n_private,
    avg(not_private) AS dealer_share, dealer_share BETWEEN 0.05 AND 0.95 AS balanced,
    avg(log_precio) FILTER (not_private = 1) AS mean_log_dealer,
    avg(log_precio) FILTER (not_private = 0) AS mean_log_private,
    mean_log_dealer - mean_log_private AS log_gap, 100 * (exp(log_gap) - 1) AS gap_pct
FROM $ads_with_seller
