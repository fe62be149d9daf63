SELECT marca, (row_number() OVER (ORDER BY count(retry_key) DESC, marca))::INT AS place, count(*) AS n_ads,
    count(retry_key) AS n_unmatched, count(*) FILTER (outcome = 'rescued') AS n_rescued
FROM $alias_rescue_match JOIN warehouse_ads USING (id)
GROUP BY marca
HAVING n_unmatched > 0
QUALIFY place <= 12
