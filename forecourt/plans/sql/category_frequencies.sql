SELECT column_name, category, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS "share",
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS place
FROM (
    UNPIVOT (SELECT combustible, transmision, region, comuna, marca, tipo_vendedor FROM warehouse_ads)
    ON COLUMNS(*) INTO NAME column_name VALUE category
)
GROUP BY column_name, category
