WITH v AS (SELECT *, lower(trim(order_status)) AS st FROM trade_orders),
a AS (
  SELECT order_id, min(created_at) AS created_at,
         min(updated_at) FILTER (WHERE st = 'paid') AS paid_time,
         min(updated_at) FILTER (WHERE st = 'shipped') AS shipped_time,
         min(updated_at) FILTER (WHERE st = 'finished') AS finished_time,
         min(updated_at) FILTER (WHERE st = 'cancelled') AS cancelled_time,
         min(updated_at) FILTER (WHERE st = 'refunded') AS refunded_time,
         arg_max(st, updated_at) AS current_status
  FROM v GROUP BY order_id)
SELECT order_id, created_at, paid_time, shipped_time, finished_time, cancelled_time, refunded_time,
       (epoch_us(paid_time) - epoch_us(created_at)) / 3600e6 AS hours_to_pay,
       (epoch_us(shipped_time) - epoch_us(paid_time)) / 3600e6 AS hours_to_ship,
       current_status
FROM a
