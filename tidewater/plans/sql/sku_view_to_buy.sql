WITH {clean_events}, {current_orders},
v AS (SELECT CAST(ets AT TIME ZONE 'UTC' AS DATE) AS dt, sku_id, member_id, ets FROM ev
      WHERE ename = 'page_view' AND member_id IS NOT NULL AND sku_id IS NOT NULL),
b AS (SELECT *, EXISTS (SELECT 1 FROM cur JOIN order_details d USING (order_id)
                        WHERE cur.member_id = v.member_id AND d.sku_id = v.sku_id AND cur.paid_at >= v.ets
                              AND cur.paid_at <= v.ets + INTERVAL 24 HOUR) AS bought FROM v)
SELECT dt, sku_id, count(DISTINCT member_id) AS n_viewers, count(DISTINCT member_id) FILTER (bought) AS n_buyers,
       count(DISTINCT member_id) FILTER (bought) / count(DISTINCT member_id) AS buy_rate
FROM b GROUP BY dt, sku_id
