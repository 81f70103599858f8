WITH {clean_events}, {current_orders},
e AS (SELECT CAST(ets AT TIME ZONE 'UTC' AS DATE) AS dt, ename, member_id FROM ev),
c AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS dt FROM cur),
p AS (SELECT CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS dt, member_id, pay_amount,
             paid_at = min(paid_at) OVER (PARTITION BY member_id) AS is_first FROM cur WHERE paid_at IS NOT NULL),
u AS (SELECT dt FROM e UNION SELECT dt FROM c UNION SELECT dt FROM p),
d AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM u)
SELECT dt, (SELECT count(*) FROM e WHERE e.dt = d.dt AND ename = 'page_view') AS page_views,
       (SELECT count(DISTINCT member_id) FROM e WHERE e.dt = d.dt) AS active_members,
       (SELECT count(*) FROM c WHERE c.dt = d.dt) AS orders_created,
       (SELECT count(*) FROM p WHERE p.dt = d.dt) AS orders_paid,
       (SELECT count(DISTINCT member_id) FROM p WHERE p.dt = d.dt) AS buyers,
       (SELECT count(DISTINCT member_id) FROM p WHERE p.dt = d.dt AND is_first) AS first_buyers,
       CAST(coalesce((SELECT sum(pay_amount) FROM p WHERE p.dt = d.dt), 0) AS DECIMAL(28, 2)) AS paid_amount,
       (SELECT count(DISTINCT member_id) FROM e WHERE e.dt = d.dt AND member_id IN (SELECT member_id FROM p WHERE p.dt = d.dt AND member_id IS NOT NULL))
         / nullif((SELECT count(DISTINCT member_id) FROM e WHERE e.dt = d.dt), 0) AS conversion
FROM d
