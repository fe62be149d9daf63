-- Every ad key against every catalog key. Edit distance never exceeds the insertions and deletions
-- that the score counts, so it may skip hopeless pairs. The common subsequence is then counted by
-- the bit-vector method of Hyyro (2004), which limits catalog keys to 126 characters.
WITH all_keys AS (
    SELECT llave_aviso AS written, true AS is_ad FROM $ad_match_keys
    UNION SELECT retry_key, true FROM $retry_keys
    UNION SELECT llave_catalogo, false FROM $collapsed_catalogs
), texts AS MATERIALIZED (
    SELECT *, array_to_string(list_sort(regexp_extract_all(written, '[^ ]+')), ' ') AS words,
        length(words) AS n
    FROM all_keys
), pairs AS MATERIALIZED (
    SELECT a.written AS ad_key, b.written AS llave_catalogo, a.n + b.n AS total, a.words AS ad_words
    FROM texts a JOIN texts b ON 100 * abs(a.n - b.n) <= 18 * (a.n + b.n)
    WHERE a.is_ad AND NOT b.is_ad AND 100 * levenshtein(a.words, b.words) <= 18 * (a.n + b.n)
), bit_masks AS MATERIALIZED (
    SELECT written AS llave_catalogo, words, n, (1::HUGEINT << n) - 1 AS ones,
        list_transform(string_split(words, ''), lambda c: list_sum(
            list_transform(string_split(words, ''), lambda d, i: (c = d)::HUGEINT << (i - 1))
        )) AS masks
    FROM texts WHERE NOT is_ad
)
SELECT ad_key, llave_catalogo, 200 * (n - bit_count(list_reduce(
    list_transform(string_split(ad_words, ''), lambda c: coalesce(masks[strpos(words, c)], 0)),
    lambda v, m: ((v + (v & m)) | (v - (v & m))) & ones, ones
))) / total AS score
FROM pairs JOIN bit_masks USING (llave_catalogo)
