WITH {current_orders},
p AS (SELECT c.*, a.parent_code AS province_code, strftime(c.paid_at, '%Y-%m') AS month
      FROM cur c LEFT JOIN area_codes a ON c.area_code = a.area_code WHERE c.paid_at IS NOT NULL)
SELECT CAST(3 - grouping(province_code) - grouping(area_code) - grouping(month) AS INTEGER) AS level,
       province_code, area_code, month, count(*) AS n_orders,
       CAST(sum(pay_amount) AS DECIMAL(28, 2)) AS pay_sum
FROM p GROUP BY GROUPING SETS ((province_code, area_code, month), (province_code, area_code), (province_code), ())
