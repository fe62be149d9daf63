SELECT count(*) AS n_rows,
    count(*) - count(price_text) AS n_missing,
    count(*) FILTER (contains(price_text, 'Consultar')) AS n_consultar,
    n_rows - n_missing - n_consultar AS n_other,
    count(digits) AS n_parsed, avg(digits) AS mean, stddev_samp(digits) AS std, min(digits) AS minimum,
    quantile_cont(digits, 0.25) AS q1, median(digits) AS "median", quantile_cont(digits, 0.75) AS q3,
    max(digits) AS maximum,
    count(*) FILTER (digits BETWEEN 1000000 AND 550000000) AS n_plausible
FROM $parsed_prices
