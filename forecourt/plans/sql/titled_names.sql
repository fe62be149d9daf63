WITH written AS (
    SELECT DISTINCT unnest([marca, modelo, comuna]) AS original FROM detail_raw
), spelled AS (
    SELECT original, string_split(regexp_replace(original, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS chars
    FROM written
)
SELECT original, array_to_string(list_transform(chars, lambda c, i:
    if(i > 1 AND regexp_matches(chars[i - 1], '\p{L}'), lower(c), if(c = 'ß', 'Ss', upper(c)))), '') AS titled
FROM spelled
