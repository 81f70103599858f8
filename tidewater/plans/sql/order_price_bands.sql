WITH {current_orders}
SELECT order_id, pay_amount,
       CASE WHEN pay_amount < 0 THEN NULL WHEN pay_amount < 50 THEN 'small'
            WHEN pay_amount < 200 THEN 'medium' WHEN pay_amount < 1000 THEN 'large'
            ELSE 'huge' END AS band
FROM cur WHERE pay_amount IS NOT NULL
