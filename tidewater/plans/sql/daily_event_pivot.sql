WITH {clean_events}
SELECT CAST(ets AS DATE) AS event_date,
       count(*) FILTER (WHERE ename = 'page_view') AS page_view,
       count(*) FILTER (WHERE ename = 'click') AS click,
       count(*) FILTER (WHERE ename = 'search') AS search,
       count(*) FILTER (WHERE ename = 'add_cart') AS add_cart,
       count(*) FILTER (WHERE ename = 'order_submit') AS order_submit,
       count(*) FILTER (WHERE ename = 'pay_success') AS pay_success,
       count(*) FILTER (WHERE ename = 'login') AS login,
       count(*) FILTER (WHERE ename = 'register') AS register,
       count(*) FILTER (WHERE ename = 'share') AS share,
       count(*) FILTER (WHERE ename = 'app_start') AS app_start
FROM ev GROUP BY 1
