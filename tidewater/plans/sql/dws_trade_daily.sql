WITH {current_orders},
area AS (SELECT a.area_code, a.parent_code AS province_code FROM area_codes a),
lines AS (
  SELECT d.*, c.member_id, c.paid_at, c.order_status, area.province_code,
         split_part(s.category_path, '/', 1) AS category1
  FROM order_details d JOIN cur c USING (order_id)
  LEFT JOIN sku_catalog s ON d.sku_id = s.sku_id
  LEFT JOIN area ON c.area_code = area.area_code
  WHERE c.paid_at IS NOT NULL AND c.order_status IS DISTINCT FROM 'cancelled')
SELECT CAST(paid_at AS DATE) AS dt, province_code, category1,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT member_id) AS n_buyers,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(line_amount) AS DECIMAL(28, 2)) AS line_amount
FROM lines GROUP BY 1, 2, 3
