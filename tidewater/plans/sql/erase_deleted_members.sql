WITH deleted AS (SELECT member_id FROM member_changes WHERE member_id IS NOT NULL
                 GROUP BY member_id HAVING arg_max(op, binlog_offset) = 'd')
SELECT 'member_profiles' AS table_name, count(*) AS n_before,
       count(*) FILTER (d.member_id IS NOT NULL) AS n_removed,
       0 AS n_masked,
       count(*) FILTER (d.member_id IS NULL) AS n_after
FROM member_profiles t LEFT JOIN deleted d ON t.member_id = d.member_id
UNION ALL
SELECT 'track_logs' AS table_name, count(*) AS n_before,
       count(*) FILTER (d.member_id IS NOT NULL) AS n_removed,
       0 AS n_masked,
       count(*) FILTER (d.member_id IS NULL) AS n_after
FROM track_logs t LEFT JOIN deleted d ON t.member_id = d.member_id
UNION ALL
SELECT 'member_changes' AS table_name, count(*) AS n_before,
       count(*) FILTER (d.member_id IS NOT NULL AND op <> 'd') AS n_removed,
       0 AS n_masked,
       count(*) FILTER (d.member_id IS NULL OR op = 'd') AS n_after
FROM member_changes t LEFT JOIN deleted d ON t.member_id = d.member_id
UNION ALL
SELECT 'trade_orders' AS table_name, count(*) AS n_before,
       0 AS n_removed,
       count(*) FILTER (d.member_id IS NOT NULL) AS n_masked,
       count(*) AS n_after
FROM trade_orders t LEFT JOIN deleted d ON t.member_id = d.member_id
UNION ALL
SELECT 'pay_flows' AS table_name, count(*) AS n_before,
       0 AS n_removed,
       count(*) FILTER (d.member_id IS NOT NULL) AS n_masked,
       count(*) AS n_after
FROM pay_flows t LEFT JOIN deleted d ON t.member_id = d.member_id
