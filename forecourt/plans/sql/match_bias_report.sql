WITH staged AS (
    SELECT known_not_private, log_precio, unnest(['strict', 'lenient', 'rescue']) AS stage,
        unnest([if(match_pass = 1, f.score_match, NULL), f.score_match, r.score_match]) AS score
    FROM $fuzzy_catalog_match f JOIN $alias_rescue_match r USING (id) JOIN $ads_with_seller USING (id)
)
SELECT stage, (score IS NOT NULL)::INT AS has_match, count(*) AS n,
    count(*) / (SELECT count(*) FROM $fuzzy_catalog_match) AS "share",
    avg(known_not_private) AS dealer_share, avg(log_precio) AS mean_log_precio,
    min(score) AS score_min, avg(score) AS score_mean, median(score) AS score_median
FROM staged
GROUP BY stage, has_match
