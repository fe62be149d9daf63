SELECT w.*, not_private AS es_automotora FROM warehouse_ads w JOIN $ads_with_seller USING (id)
