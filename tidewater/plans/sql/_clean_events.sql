-- Shared prefix: one row per log_id (earliest arrival), names and event time normalised.
ev AS (
  SELECT *,
         NULLIF(lower(trim(event_name)), '') AS ename,
         CASE WHEN event_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
                   AND event_time < TIMESTAMPTZ '2024-06-01 00:00:00+00'
                   AND event_time <= arrival_time
              THEN event_time ELSE arrival_time END AS ets
  FROM track_logs
  QUALIFY row_number() OVER (PARTITION BY log_id
                             ORDER BY arrival_time, event_time NULLS LAST, dt, props NULLS LAST,
                                      member_id NULLS LAST, sku_id NULLS LAST, page_url NULLS LAST) = 1
)
