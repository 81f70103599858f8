WITH {current_orders},
ranked AS (SELECT CAST(row_number() OVER (ORDER BY pay_amount DESC, order_id) AS INTEGER) AS position,
                  order_id, member_id, pay_amount FROM cur WHERE pay_amount IS NOT NULL)
SELECT * FROM ranked WHERE position BETWEEN 11 AND 30
