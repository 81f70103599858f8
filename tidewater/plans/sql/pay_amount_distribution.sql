SELECT pay_channel, count(*) AS n, avg(CAST(pay_amount AS DOUBLE)) AS mean,
       stddev_samp(CAST(pay_amount AS DOUBLE)) AS stddev,
       min(pay_amount) AS min_amount, max(pay_amount) AS max_amount,
       quantile_cont(CAST(pay_amount AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(pay_amount AS DOUBLE), 0.9) AS p90,
       quantile_cont(CAST(pay_amount AS DOUBLE), 0.99) AS p99
FROM pay_flows WHERE pay_status = 'SUCCESS' GROUP BY pay_channel
