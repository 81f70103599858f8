WITH {current_orders},
l AS (SELECT detail_id, order_id, sku_id, paid_at, line_amount, CAST(pay_amount * 100 AS HUGEINT) AS pay,
             CAST(greatest(line_amount, 0) * 100 AS HUGEINT) AS w
      FROM order_details JOIN cur USING (order_id) WHERE pay_amount IS NOT NULL),
s AS (SELECT *, coalesce(pay * w // nullif(sum(w) OVER (PARTITION BY order_id), 0), 0) AS part FROM l)
SELECT detail_id, order_id, sku_id, paid_at, line_amount,
       CAST((part + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY line_amount DESC, detail_id) = 1
                         THEN pay - sum(part) OVER (PARTITION BY order_id) ELSE 0 END) / 100 AS DECIMAL(18, 2)) AS paid_share
FROM s
