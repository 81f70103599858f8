WITH {current_orders}
SELECT order_status, count(*) AS n_orders, count(paid_at) AS n_paid,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_amount_sum,
       avg(CAST(pay_amount AS DOUBLE)) AS avg_pay
FROM cur GROUP BY order_status
