SELECT * EXCLUDE (is_bare) FROM $collapsed_catalogs WHERE NOT is_bare
