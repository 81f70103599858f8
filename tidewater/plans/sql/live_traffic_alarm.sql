-- Hourly events per name against the mean of the same hour in the four weeks before.
WITH {clean_events},
counts AS (
  SELECT ename AS event_name, date_trunc('hour', ets) AS hour, count(*) AS n
  FROM ev WHERE ename IS NOT NULL GROUP BY 1, 2),
hours AS (
  SELECT event_name, unnest(generate_series(TIMESTAMPTZ '2024-05-29 00:00:00+00', TIMESTAMPTZ '2024-05-31 23:00:00+00',
                                            INTERVAL 1 HOUR)) AS hour
  FROM (SELECT DISTINCT event_name FROM counts
        WHERE hour >= TIMESTAMPTZ '2024-05-01 00:00:00+00' AND hour < TIMESTAMPTZ '2024-05-29 00:00:00+00')),
compared AS (
  SELECT event_name, hour,
         coalesce((SELECT n FROM counts c WHERE c.event_name = h.event_name AND c.hour = h.hour), 0) AS n_events,
         coalesce((SELECT sum(n) FROM counts c WHERE c.event_name = h.event_name AND c.hour IN (
           h.hour - INTERVAL 7 DAY, h.hour - INTERVAL 14 DAY, h.hour - INTERVAL 21 DAY, h.hour - INTERVAL 28 DAY)), 0) / 4
           AS expected
  FROM hours h)
SELECT *, (n_events - expected) ^ 2 > 9 * expected AS is_alarm FROM compared
