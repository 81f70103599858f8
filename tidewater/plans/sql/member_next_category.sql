-- Main category of each order and of the member's next order.
WITH {current_orders},
amounts AS (
  SELECT order_id, split_part(category_path, '/', 1) AS category, sum(line_amount) AS amount
  FROM order_details JOIN sku_catalog USING (sku_id) GROUP BY 1, 2),
main AS (
  SELECT order_id, category FROM amounts
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY amount DESC, category) = 1),
orders AS (
  SELECT o.member_id, o.order_id, o.created_at, m.category
  FROM cur o LEFT JOIN main m USING (order_id) WHERE o.member_id IS NOT NULL)
SELECT *, lead(order_id) OVER w AS next_order_id, lead(created_at) OVER w AS next_created_at,
       lead(category) OVER w AS next_category
FROM orders WINDOW w AS (PARTITION BY member_id ORDER BY created_at, order_id)
