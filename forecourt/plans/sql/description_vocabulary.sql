SELECT stop_list, term, (row_number() OVER (PARTITION BY stop_list ORDER BY sum(tf) DESC, term))::INT AS place,
    sum(tf)::BIGINT AS n_occurrences, count(*) AS n_docs
FROM $description_terms
GROUP BY stop_list, term
QUALIFY place <= 300
