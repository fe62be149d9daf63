WITH members AS (
    SELECT 'common' AS list_name, 30 AS kept,
        regexp_replace(price_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS price_text
    FROM $parsed_prices WHERE price_text IS NOT NULL
    UNION ALL SELECT 'odd', 30, price_text FROM $parsed_prices
        WHERE regexp_full_match(price_text, '[$][0-9.]+') IS NOT TRUE
    UNION ALL SELECT 'discount', 50, price_text FROM $parsed_prices WHERE regexp_matches(price_text, '-[0-9]+%')
    UNION ALL SELECT 'too_high', 20, price_text FROM $parsed_prices WHERE first_dash > 250000000
    UNION ALL SELECT 'too_low', 20, price_text FROM $parsed_prices WHERE first_dash < 1000000
), counted AS (
    SELECT list_name, kept, price_text, count(*) AS n,
        (sum(count(*)) OVER (PARTITION BY list_name))::BIGINT AS list_rows
    FROM members GROUP BY list_name, kept, price_text
)
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY n DESC, price_text))::INT AS place,
    price_text, n, list_rows
FROM counted
WHERE price_text IS NOT NULL
QUALIFY place <= kept
