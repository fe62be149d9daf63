SELECT * EXCLUDE (after_rescue) FROM $filled_specs WHERE after_rescue
