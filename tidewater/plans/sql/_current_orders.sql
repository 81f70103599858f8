-- Shared prefix: the newest version of each order, status normalised.
cur AS (
  SELECT * EXCLUDE (order_status), lower(trim(order_status)) AS order_status
  FROM trade_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
