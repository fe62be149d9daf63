SELECT (row_number() OVER (ORDER BY n_null DESC, column_name))::INT AS place, column_name, n_null,
    printf('%.1f%%', n_null / n_rows * 100) AS share_label
FROM $warehouse_profile
WHERE n_null > 0
