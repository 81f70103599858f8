WITH {current_orders},
q AS (SELECT split_part(s.category_path, '/', 1) AS category1, l.sku_id, CAST(sum(l.quantity) AS BIGINT) AS qty
      FROM order_details l JOIN cur c USING (order_id) JOIN sku_catalog s ON l.sku_id = s.sku_id
      WHERE c.paid_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category1 ORDER BY qty DESC) AS INTEGER) AS qty_rank FROM q)
SELECT * FROM r WHERE qty_rank <= 3
