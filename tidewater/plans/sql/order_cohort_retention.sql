WITH o AS (SELECT DISTINCT member_id, date_trunc('month', created_at AT TIME ZONE 'UTC') AS m
           FROM trade_orders WHERE member_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT member_id, min(m) AS cohort FROM o GROUP BY member_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
g AS (SELECT cohort, cohort_size, unnest(generate_series(cohort, TIMESTAMP '2024-05-01', INTERVAL 1 MONTH)) AS m FROM s),
a AS (SELECT cohort, m, count(*) AS n FROM o JOIN c USING (member_id) GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort, date_diff('month', cohort, m) AS period, cohort_size,
       coalesce(n, 0) AS n_active, coalesce(n, 0) / cohort_size AS retention
FROM g LEFT JOIN a USING (cohort, m)
