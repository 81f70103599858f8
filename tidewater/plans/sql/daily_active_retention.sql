WITH {clean_events},
a AS (SELECT DISTINCT member_id, CAST(ets AT TIME ZONE 'UTC' AS DATE) AS dt FROM ev WHERE member_id IS NOT NULL),
r AS (
  SELECT dt, count(*) AS n_active,
         CASE WHEN dt + 1 <= DATE '2024-05-31' THEN count(*) FILTER (EXISTS (SELECT 1 FROM a b WHERE b.member_id = a.member_id AND b.dt = a.dt + 1)) END AS active_d1,
         CASE WHEN dt + 7 <= DATE '2024-05-31' THEN count(*) FILTER (EXISTS (SELECT 1 FROM a b WHERE b.member_id = a.member_id AND b.dt = a.dt + 7)) END AS active_d7,
         CASE WHEN dt + 30 <= DATE '2024-05-31' THEN count(*) FILTER (EXISTS (SELECT 1 FROM a b WHERE b.member_id = a.member_id AND b.dt = a.dt + 30)) END AS active_d30
  FROM a WHERE dt <= DATE '2024-05-31' GROUP BY dt)
SELECT *, active_d1 / n_active AS retention_d1, active_d7 / n_active AS retention_d7, active_d30 / n_active AS retention_d30
FROM r
