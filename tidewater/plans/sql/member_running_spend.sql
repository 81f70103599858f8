WITH {current_orders}
SELECT order_id, member_id, paid_at,
       sum(pay_amount) OVER (o ROWS UNBOUNDED PRECEDING) AS running_pay,
       avg(pay_amount) OVER (o ROWS 2 PRECEDING) AS moving_avg_3,
       (SELECT sum(b.pay_amount) FROM cur b
        WHERE b.member_id = cur.member_id AND b.paid_at <= cur.paid_at
              AND b.paid_at > cur.paid_at - INTERVAL 30 DAY) AS pay_30d
FROM cur WHERE member_id IS NOT NULL AND paid_at IS NOT NULL AND pay_amount IS NOT NULL
WINDOW o AS (PARTITION BY member_id ORDER BY paid_at, order_id)
