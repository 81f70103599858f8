WITH v AS (SELECT order_id, count(DISTINCT updated_at) AS n_versions FROM trade_orders GROUP BY order_id),
{current_orders}
SELECT order_id, order_no, member_id, shop_id, area_code, order_status, total_amount, discount_amount,
       freight_amount, pay_amount, created_at, paid_at, updated_at, n_versions
FROM cur JOIN v USING (order_id)
