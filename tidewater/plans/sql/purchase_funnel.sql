WITH {clean_events},
e AS (SELECT member_id, ename, ets FROM ev WHERE member_id IS NOT NULL),
s1 AS (SELECT member_id, min(ets) AS t1 FROM e WHERE ename = 'page_view' GROUP BY member_id),
s2 AS (SELECT member_id, t1, min(ets) AS t2 FROM s1 JOIN e USING (member_id)
       WHERE ename = 'add_cart' AND ets > t1 AND ets <= t1 + INTERVAL 24 HOUR GROUP BY ALL),
s3 AS (SELECT member_id, t1, min(ets) AS t3 FROM s2 JOIN e USING (member_id)
       WHERE ename = 'order_submit' AND ets > t2 AND ets <= t1 + INTERVAL 24 HOUR GROUP BY ALL),
s4 AS (SELECT DISTINCT member_id FROM s3 JOIN e USING (member_id)
       WHERE ename = 'pay_success' AND ets > t3 AND ets <= t1 + INTERVAL 24 HOUR),
n AS (SELECT 1 AS step_no, 'page_view' AS step_name, (SELECT count(*) FROM s1) AS n_members
      UNION ALL SELECT 2, 'add_cart', (SELECT count(*) FROM s2)
      UNION ALL SELECT 3, 'order_submit', (SELECT count(*) FROM s3)
      UNION ALL SELECT 4, 'pay_success', (SELECT count(*) FROM s4))
SELECT *, n_members / (SELECT n_members FROM n WHERE step_no = 1) AS pct_of_first FROM n
