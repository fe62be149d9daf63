-- DuckDB has no NFKD: accents are stripped, and the two other such characters in use are spelled out.
WITH written AS (
    SELECT unnest([marca, modelo]) AS original FROM spec_catalog
    UNION SELECT unnest([marca, modelo]) FROM warehouse_ads
), folded AS (
    SELECT original, regexp_replace(
        strip_accents(replace(replace(lower(original), '½', '12'), chr(160), ' ')), '[^\x00-\x7f]', '', 'g'
    ) AS plain
    FROM written
)
SELECT original,
    coalesce(trim(regexp_replace(plain, '[^a-z0-9]+', ' ', 'g')), 'nan') AS normal,
    trim(regexp_replace(list_reduce(
        [normal, 'motors', 'motor', 'corporation', 'corp', 'co', 'chile', 'ltda', 's a', 'automotive',
         'group', 'inc', 'limited'],
        lambda brand, word: regexp_replace(brand, '\b' || word || '\b', '', 'g')
    ), ' +', ' ', 'g')) AS bare
FROM folded
