WITH {clean_events},
names AS (SELECT unnest(['page_view', 'click', 'search', 'add_cart', 'order_submit', 'pay_success', 'login',
                         'register', 'share', 'app_start']) AS event_name),
hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-01 00:00:00+00', TIMESTAMPTZ '2024-05-31 23:00:00+00',
                                        INTERVAL 1 HOUR)) AS hour),
n AS (SELECT date_trunc('hour', ets) AS hour, ename AS event_name, count(*) AS n FROM ev GROUP BY ALL)
SELECT hour, event_name, coalesce(n, 0) AS n_events FROM hours CROSS JOIN names LEFT JOIN n USING (hour, event_name)
