SELECT *, joined_rows = listing_rows AS row_preserving FROM (SELECT
    (SELECT count(*) FROM listing_raw) AS listing_rows,
    (SELECT count(*) FROM detail_raw) AS detail_rows,
    (SELECT count(DISTINCT id) FROM listing_raw) AS listing_ids,
    (SELECT count(DISTINCT id) FROM detail_raw) AS detail_ids,
    (SELECT count(DISTINCT id) FROM listing_raw SEMI JOIN detail_raw USING (id)) AS common_ids,
    (SELECT count(*) FROM listing_raw SEMI JOIN detail_raw USING (id)) AS listing_rows_with_detail,
    (SELECT count(*) FROM listing_raw ANTI JOIN detail_raw USING (id)) AS listing_rows_without_detail,
    (SELECT count(*) FROM detail_raw ANTI JOIN listing_raw USING (id)) AS orphan_detail_rows,
    (SELECT count(*) FROM listing_raw LEFT JOIN detail_raw USING (id)) AS joined_rows
)
