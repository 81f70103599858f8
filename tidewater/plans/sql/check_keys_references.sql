SELECT 'dup_detail_id' AS check_id, (SELECT count(*) FROM (SELECT detail_id FROM order_details WHERE detail_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS n_violations
UNION ALL SELECT 'dup_pay_id', (SELECT count(*) FROM (SELECT pay_id FROM pay_flows WHERE pay_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dup_order_version', (SELECT count(*) FROM (SELECT order_id, updated_at FROM (SELECT DISTINCT * FROM trade_orders) GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'orphan_line_order', (SELECT count(*) FROM order_details d WHERE d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trade_orders o WHERE o.order_id = d.order_id))
UNION ALL SELECT 'orphan_pay_order', (SELECT count(*) FROM pay_flows d WHERE d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trade_orders o WHERE o.order_id = d.order_id))
UNION ALL SELECT 'orphan_order_member', (SELECT count(*) FROM trade_orders d WHERE d.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM member_profiles m WHERE m.member_id = d.member_id))
UNION ALL SELECT 'orphan_track_member', (SELECT count(*) FROM track_logs d WHERE d.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM member_profiles m WHERE m.member_id = d.member_id))
UNION ALL SELECT 'orphan_line_sku', (SELECT count(*) FROM order_details d WHERE d.sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sku_catalog s WHERE s.sku_id = d.sku_id))
UNION ALL SELECT 'orphan_track_sku', (SELECT count(*) FROM track_logs d WHERE d.sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sku_catalog s WHERE s.sku_id = d.sku_id))
