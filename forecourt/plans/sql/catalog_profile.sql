WITH counted AS (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM $catalog_cells)
    ON COLUMNS(*) INTO NAME column_name VALUE counts
)
SELECT column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END
        AS data_type,
    counts[1] - counts[2] AS n_null, 100 * n_null / nullif(counts[1], 0) AS pct_null, counts[3] AS n_distinct,
    (row_number() OVER (ORDER BY counts[2], counts[3] DESC, column_name))::INT AS place,
    regexp_matches(lower(column_name), 'marca|modelo|version|ano|año|anio|cilindrada|potencia|traccion'
        || '|puertas|combustible|transmision|carroceria|tipo') AS technical,
    NOT regexp_matches(lower(column_name), 'precio|tasacion|permiso') AS usable
FROM counted JOIN (DESCRIBE spec_catalog) USING (column_name)
