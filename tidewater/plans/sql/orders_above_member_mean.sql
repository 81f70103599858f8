WITH {current_orders},
paid AS (SELECT * FROM cur WHERE pay_amount IS NOT NULL AND member_id IS NOT NULL),
m AS (SELECT member_id, avg(CAST(pay_amount AS DOUBLE)) AS member_mean FROM paid GROUP BY member_id)
SELECT order_id, member_id, pay_amount, member_mean FROM paid JOIN m USING (member_id)
WHERE CAST(pay_amount AS DOUBLE) > member_mean
