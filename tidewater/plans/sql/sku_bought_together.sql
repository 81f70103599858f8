WITH {current_orders},
i AS (SELECT DISTINCT order_id, sku_id FROM order_details JOIN cur USING (order_id)
      WHERE paid_at IS NOT NULL AND sku_id IS NOT NULL),
n AS (SELECT sku_id, count(*) AS n FROM i GROUP BY sku_id),
p AS (SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS n_both
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY 1, 2)
SELECT sku_a, sku_b, n_both, x.n AS n_a, y.n AS n_b, n_both / x.n AS confidence_ab, n_both / y.n AS confidence_ba,
       n_both * (SELECT count(DISTINCT order_id) FROM i) / (x.n * y.n) AS lift
FROM p JOIN n x ON x.sku_id = sku_a JOIN n y ON y.sku_id = sku_b
