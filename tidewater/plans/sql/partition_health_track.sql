WITH c AS (SELECT CAST(dt AS DATE) AS dt, count(*) AS n FROM track_logs GROUP BY 1),
cal AS (SELECT CAST(d AS DATE) AS dt FROM (SELECT min(dt) AS lo, max(dt) AS hi FROM c),
        generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)),
j AS (SELECT cal.dt, coalesce(c.n, 0) AS n_rows FROM cal LEFT JOIN c USING (dt)),
m AS (SELECT *, avg(CAST(n_rows AS DOUBLE)) OVER (ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_mean FROM j)
SELECT dt, n_rows, trailing_mean, n_rows = 0 AS is_missing,
       coalesce(abs(n_rows - trailing_mean) > 0.5 * trailing_mean, false) AS is_anomalous
FROM m
