SELECT shop_id, count(DISTINCT order_id) AS n_orders, count(DISTINCT member_id) AS n_buyers,
       list_sort(list_distinct(list(lower(trim(order_status))))) AS statuses
FROM trade_orders GROUP BY shop_id
