WITH {current_orders}
SELECT order_status, count(*) AS n_orders, CAST(sum(pay_amount) AS DECIMAL(28, 2)) AS total_pay
FROM cur WHERE CAST(created_at AS DATE) = DATE '2024-04-15' GROUP BY order_status
