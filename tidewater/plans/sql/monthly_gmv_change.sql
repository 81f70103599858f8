WITH {current_orders},
g AS (SELECT a.parent_code AS province_code, date_trunc('month', c.paid_at) AS m,
             CAST(sum(c.pay_amount) AS DECIMAL(28, 2)) AS gmv
      FROM cur c LEFT JOIN area_codes a ON c.area_code = a.area_code
      WHERE c.paid_at IS NOT NULL GROUP BY 1, 2)
SELECT g.province_code, strftime(g.m, '%Y-%m') AS month, g.gmv, p.gmv AS prev_gmv,
       CASE WHEN p.gmv <> 0 THEN CAST((g.gmv - p.gmv) AS DOUBLE) / CAST(p.gmv AS DOUBLE) END AS change_pct
FROM g LEFT JOIN g p ON g.province_code IS NOT DISTINCT FROM p.province_code
                    AND p.m = g.m - INTERVAL 1 MONTH
