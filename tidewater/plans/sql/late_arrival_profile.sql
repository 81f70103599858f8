WITH {clean_events},
l AS (
  SELECT CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS dt,
         CASE WHEN event_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-06-01 00:00:00+00'
                   AND event_time <= arrival_time THEN epoch_us(arrival_time) - epoch_us(event_time) END AS us
  FROM ev)
SELECT dt, count(*) AS n_events, count(us) AS n_timed,
       quantile_disc(us // 1000000, 0.5) AS lag_p50, quantile_disc(us // 1000000, 0.9) AS lag_p90,
       quantile_disc(us // 1000000, 0.99) AS lag_p99, quantile_disc(us // 1000000, 0.999) AS lag_p999,
       max(us // 1000000) AS lag_max, count(*) FILTER (us > 3600000000) AS n_late,
       count(*) FILTER (us > 3600000000) / nullif(count(us), 0) AS late_share
FROM l GROUP BY dt
