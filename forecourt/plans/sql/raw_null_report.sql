WITH cells AS (
    SELECT 'listing' AS dataset, * FROM (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (line_no))) FROM $listing_cells)
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE filled)
    UNION ALL
    SELECT 'detail', * FROM (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (line_no))) FROM $detail_cells)
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE filled)
    UNION ALL
    SELECT 'joined', * FROM (
        UNPIVOT (
            SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (line_no, detail_line_no)))
            FROM $join_listing_detail)
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE filled)
)
SELECT dataset, column_name, n_rows, n_rows - filled AS n_missing,
    100 * n_missing / nullif(n_rows, 0) AS pct_missing
FROM cells
