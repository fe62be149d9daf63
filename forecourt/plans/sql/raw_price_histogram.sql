WITH prices AS (
    SELECT digits AS x FROM $parsed_prices WHERE digits > 1000000 AND digits < 100000000
), span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM prices HAVING count(*) > 0
), bins AS (
    SELECT *, unnest(range(50))::INT AS bin_no FROM span
)
SELECT bin_no, lo + bin_no * (hi - lo) / 50 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high,
    (SELECT count(*) FROM prices
     WHERE least((100 * (x - lo))::BIGINT // (2 * (hi - lo))::BIGINT, 49) = bin_no) AS n
FROM bins
