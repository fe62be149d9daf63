SELECT step_no, rule_name,
    (SELECT count(*) FROM $judged_records WHERE coalesce(failed_step, 5) >= step_no) AS rows_in,
    (SELECT count(*) FROM $judged_records WHERE failed_step = step_no) AS rows_removed,
    (SELECT count(*) FROM $judged_records WHERE coalesce(failed_step, 5) > step_no) AS rows_out
FROM (VALUES (1, 'price_and_brand'), (2, 'price_range'), (3, 'mileage_range'), (4, 'year_range'))
    AS steps(step_no, rule_name)
