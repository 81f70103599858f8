SELECT sku_id, list_price,
       CASE WHEN list_price IS NULL THEN 'unknown' WHEN list_price < 50 THEN 'budget'
            WHEN list_price < 300 THEN 'standard' WHEN list_price < 1000 THEN 'premium'
            ELSE 'luxury' END AS tier,
       lower(trim(sku_status)) = 'on_sale' AS is_on_sale
FROM sku_catalog
