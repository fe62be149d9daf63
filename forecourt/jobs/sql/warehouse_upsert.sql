SELECT * FROM warehouse_ads WHERE id NOT IN (SELECT id FROM $load_batch)
UNION ALL
SELECT * FROM $load_batch
