WITH {current_orders}
SELECT order_id, CAST(created_at AS DATE) AS order_date, strftime(created_at, '%Y-%m') AS order_month,
       CAST(weekofyear(created_at) AS INTEGER) AS iso_week, CAST(isodow(created_at) AS INTEGER) AS iso_weekday,
       last_day(CAST(created_at AS DATE)) AS month_end,
       CAST(CAST(paid_at AS DATE) - CAST(created_at AS DATE) AS INTEGER) AS days_to_pay,
       strftime(paid_at + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS paid_local
FROM cur
