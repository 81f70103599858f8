WITH {clean_events},
v AS (SELECT device_id, log_id, ets, split_part(page_url, '?', 1) AS page FROM ev
      WHERE ename = 'page_view' AND device_id IS NOT NULL AND page_url IS NOT NULL),
s AS (SELECT *, lag(page) OVER w AS page_before, lag(ets) OVER w AS ets_before, lead(ets) OVER w AS ets_after
      FROM v WINDOW w AS (PARTITION BY device_id ORDER BY ets, log_id)),
m AS (SELECT CASE WHEN ets <= ets_before + INTERVAL 30 MINUTE THEN page_before END AS from_page, page AS to_page
      FROM s
      UNION ALL
      SELECT page, NULL FROM s WHERE ets_after IS NULL OR ets_after > ets + INTERVAL 30 MINUTE)
SELECT from_page, to_page, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM m GROUP BY from_page, to_page
