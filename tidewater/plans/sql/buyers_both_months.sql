SELECT member_id FROM trade_orders
WHERE member_id IS NOT NULL AND created_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
INTERSECT
SELECT member_id FROM trade_orders
WHERE member_id IS NOT NULL AND created_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-05-01 00:00:00+00'
