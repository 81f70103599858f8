WITH {current_orders},
paid AS (SELECT member_id, date_trunc('month', paid_at AT TIME ZONE 'UTC') AS m, sum(pay_amount) AS pay FROM cur
         WHERE member_id IS NOT NULL AND paid_at IS NOT NULL AND pay_amount IS NOT NULL GROUP BY ALL),
grid AS (SELECT member_id, unnest(generate_series(min(m), TIMESTAMP '2024-05-01', INTERVAL 1 MONTH)) AS m
         FROM paid GROUP BY member_id)
SELECT member_id, strftime(m, '%Y-%m') AS month, coalesce(pay, 0) AS month_pay,
       sum(coalesce(pay, 0)) OVER (PARTITION BY member_id ORDER BY m) AS closing_balance
FROM grid LEFT JOIN paid USING (member_id, m)
