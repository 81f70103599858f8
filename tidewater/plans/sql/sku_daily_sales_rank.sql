WITH {current_orders},
d AS (SELECT CAST(c.paid_at AS DATE) AS dt, l.sku_id, CAST(sum(l.quantity) AS BIGINT) AS qty,
             CAST(sum(l.line_amount) AS DECIMAL(28, 2)) AS amount
      FROM order_details l JOIN cur c USING (order_id)
      WHERE c.paid_at IS NOT NULL AND l.sku_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY dt ORDER BY amount DESC) AS INTEGER) AS sales_rank,
             CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY dt) AS DOUBLE) AS day_share FROM d)
SELECT dt, sku_id, qty, amount, sales_rank, day_share FROM r WHERE sales_rank <= 10
