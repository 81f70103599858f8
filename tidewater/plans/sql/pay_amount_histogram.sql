WITH {current_orders},
b AS (SELECT CASE WHEN pay_amount < 0 THEN 0 WHEN pay_amount >= 2000 THEN 21
                  ELSE CAST(floor(pay_amount / 100) AS INTEGER) + 1 END AS bin
      FROM cur WHERE pay_amount IS NOT NULL),
grid AS (SELECT CAST(k AS INTEGER) AS bin FROM range(0, 22) t(k))
SELECT grid.bin,
       CASE WHEN grid.bin = 0 THEN NULL ELSE CAST((grid.bin - 1) * 100 AS DECIMAL(18, 2)) END AS lower,
       CASE WHEN grid.bin = 21 THEN NULL ELSE CAST(grid.bin * 100 AS DECIMAL(18, 2)) END AS upper,
       count(b.bin) AS n
FROM grid LEFT JOIN b ON grid.bin = b.bin GROUP BY grid.bin
