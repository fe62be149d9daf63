WITH results AS (
    SELECT unnest(['digits', 'first_dash', 'whole_percent', 'current']) AS "parser",
        unnest([digits, first_dash, whole_percent, "current"]) AS x, "current" AS today, 1 AS listed
    FROM $parsed_prices
)
SELECT "parser", count(x) AS n_parsed, count(listed) - count(x) AS n_null,
    count(*) FILTER (x < 1000000) AS n_low, count(*) FILTER (x > 250000000) AS n_high,
    median(x) AS "median", count(*) FILTER (x IS DISTINCT FROM today) AS n_differs
FROM (SELECT unnest(['digits', 'first_dash', 'whole_percent', 'current']) AS "parser")
LEFT JOIN results USING ("parser")
GROUP BY "parser"
