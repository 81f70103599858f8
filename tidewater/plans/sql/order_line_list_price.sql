SELECT d.detail_id, d.order_id, d.sku_id, d.created_at, d.unit_price, coalesce(op <> 'd', false) AS was_listed,
       CASE WHEN op <> 'd' THEN c.list_price END AS list_price, CASE WHEN op <> 'd' THEN lower(trim(c.sku_status)) END AS sku_status,
       CASE WHEN op <> 'd' THEN d.unit_price - c.list_price END AS price_gap
FROM order_details d LEFT JOIN sku_changes c ON c.sku_id = d.sku_id AND c.change_time <= d.created_at
QUALIFY row_number() OVER (PARTITION BY d.detail_id ORDER BY c.binlog_offset DESC NULLS LAST) = 1
