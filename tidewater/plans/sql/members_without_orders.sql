SELECT member_id, member_level, register_channel, register_time FROM member_profiles m
WHERE NOT EXISTS (SELECT 1 FROM trade_orders o WHERE o.member_id = m.member_id)
