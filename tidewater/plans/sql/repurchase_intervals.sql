WITH {current_orders},
p AS (SELECT member_id,
             (epoch_us(paid_at) - epoch_us(lag(paid_at) OVER (PARTITION BY member_id ORDER BY paid_at, order_id))) / 86400e6 AS gap
      FROM cur WHERE member_id IS NOT NULL AND paid_at IS NOT NULL)
SELECT member_id, count(*) AS n_orders, avg(gap) AS mean_gap_days, min(gap) AS min_gap_days,
       max(gap) AS max_gap_days
FROM p GROUP BY member_id HAVING count(*) >= 2
