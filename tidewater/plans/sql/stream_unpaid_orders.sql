WITH placed AS (SELECT order_id, member_id, created_at, created_at + INTERVAL 24 HOUR AS due_at FROM trade_orders
                QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at) = 1)
SELECT * FROM placed o
WHERE due_at < (SELECT max(created_at) FROM pay_flows)
  AND NOT EXISTS (SELECT 1 FROM pay_flows p WHERE p.order_id = o.order_id AND p.pay_status = 'SUCCESS'
                  AND p.created_at <= o.due_at)
