WITH {clean_events}
SELECT date_trunc('hour', ets) AS bucket_start, ename AS event_name, member_id,
       count(*) AS n_events,
       CAST(coalesce(sum(round(CAST(CAST(event_value AS VARCHAR) AS DECIMAL(38, 10)), 2)), 0) AS DECIMAL(28, 2)) AS value_sum,
       count(event_value) AS value_n
FROM ev WHERE ets < TIMESTAMPTZ '2024-05-31 12:00:00+00'
GROUP BY 1, 2, 3
