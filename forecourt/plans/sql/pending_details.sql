SELECT id, min(line_no) AS line_no, arg_min(url, line_no) AS url
FROM listing_raw
WHERE id NOT IN (SELECT id FROM detail_raw)
GROUP BY id
