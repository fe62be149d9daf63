SELECT * EXCLUDE (after_rescue, n_imputed) FROM $filled_specs WHERE NOT after_rescue
