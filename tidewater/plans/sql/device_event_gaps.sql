WITH {clean_events},
e AS (SELECT *, row_number() OVER w AS event_no, lag(ename) OVER w AS prev_event_name,
             lead(ename) OVER w AS next_event_name, lag(ets) OVER w AS prev_ts,
             first_value(page_url) OVER w AS first_page
      FROM ev WHERE device_id IS NOT NULL
      WINDOW w AS (PARTITION BY device_id ORDER BY ets, log_id))
SELECT log_id, device_id, ets AS event_ts, event_no, prev_event_name, next_event_name,
       floor((epoch_us(ets) - epoch_us(prev_ts)) / 1e6)::BIGINT AS gap_seconds, first_page
FROM e
