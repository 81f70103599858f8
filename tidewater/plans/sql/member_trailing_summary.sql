WITH {clean_events},
e AS (SELECT *, DATE '2024-05-31' - CAST(ets AS DATE) AS age FROM ev
      WHERE member_id IS NOT NULL AND CAST(ets AS DATE) <= DATE '2024-05-31')
SELECT member_id, count(*) FILTER (WHERE age = 0) AS events_1d,
       count(*) FILTER (WHERE age <= 6) AS events_7d,
       count(*) FILTER (WHERE age <= 29) AS events_30d,
       count(*) AS events_td,
       coalesce(sum(event_value) FILTER (WHERE age <= 29), 0.0) AS value_30d,
       max(ets) AS last_seen
FROM e GROUP BY member_id
