WITH {current_orders}
SELECT order_id, member_id,
       row_number() OVER (PARTITION BY member_id ORDER BY created_at, order_id) AS order_seq,
       rank() OVER p AS pay_rank, dense_rank() OVER p AS pay_dense_rank,
       ntile(4) OVER (PARTITION BY member_id ORDER BY pay_amount DESC NULLS LAST, order_id) AS pay_quartile,
       percent_rank() OVER p AS pay_pct_rank
FROM cur WHERE member_id IS NOT NULL
WINDOW p AS (PARTITION BY member_id ORDER BY pay_amount DESC NULLS LAST)
