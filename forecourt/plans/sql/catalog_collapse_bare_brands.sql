SELECT * EXCLUDE (is_bare) FROM $collapsed_catalogs WHERE is_bare
