WITH layout AS (
    SELECT column_name, (row_number() OVER ())::INT AS ordinal,
        replace(lower(column_type), 'varchar', 'string') AS data_type
    FROM (DESCRIBE warehouse_ads)
), counted AS (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM warehouse_ads)
    ON COLUMNS(*) INTO NAME column_name VALUE counts
)
SELECT column_name, ordinal, data_type, counts[1] AS n_rows, counts[1] - counts[2] AS n_null,
    100 * n_null / nullif(n_rows, 0) AS pct_null, counts[3] AS n_distinct
FROM layout JOIN counted USING (column_name)
