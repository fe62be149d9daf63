SELECT stop_list, id, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY stop_list, id)) AS weight
FROM (
    SELECT *, tf * (ln((1 + (SELECT count(*) FROM warehouse_ads)) / (1 + n_docs)) + 1) AS raw
    FROM $description_terms JOIN $description_vocabulary USING (stop_list, term)
)
