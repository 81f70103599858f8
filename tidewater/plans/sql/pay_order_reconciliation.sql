WITH {current_orders},
f AS (SELECT order_id, CAST(sum(pay_amount) AS DECIMAL(28, 2)) AS paid_sum, count(*) AS n_success,
             min(created_at) AS first_flow
      FROM pay_flows WHERE pay_status = 'SUCCESS' GROUP BY order_id),
j AS (SELECT coalesce(c.order_id, f.order_id) AS order_id, c.pay_amount AS order_pay, c.paid_at,
             f.paid_sum, coalesce(f.n_success, 0) AS n_success, f.first_flow
      FROM cur c FULL OUTER JOIN f ON c.order_id = f.order_id),
k AS (SELECT *, CASE WHEN n_success > 1 THEN 'multiple_success'
                     WHEN order_pay IS NULL AND paid_sum IS NULL THEN NULL
                     WHEN paid_sum IS NULL THEN 'missing_payment'
                     WHEN order_pay IS NULL THEN 'missing_order'
                     WHEN order_pay <> paid_sum THEN 'amount_mismatch' END AS issue FROM j)
SELECT order_id, CAST(coalesce(paid_at, first_flow) AS DATE) AS dt, order_pay, paid_sum, n_success, issue
FROM k WHERE issue IS NOT NULL
