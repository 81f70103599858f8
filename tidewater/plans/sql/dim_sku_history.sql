-- States are found at every change time from all changes up to it.
WITH t AS (SELECT DISTINCT sku_id, change_time FROM sku_changes),
s AS (SELECT t.sku_id, t.change_time,
             arg_max(CASE WHEN op = 'd' THEN 'gone' ELSE concat(coalesce(CAST(list_price AS VARCHAR), '-'), '/', coalesce(lower(trim(sku_status)), '-')) END, binlog_offset) AS state,
             max(binlog_offset) AS latest
      FROM t JOIN sku_changes c ON c.sku_id = t.sku_id AND c.change_time <= t.change_time GROUP BY 1, 2),
m AS (SELECT * FROM s QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sku_id ORDER BY change_time)),
h AS (SELECT *, lead(change_time) OVER (PARTITION BY sku_id ORDER BY change_time) AS valid_to FROM m),
v AS (SELECT h.sku_id, x.list_price, lower(trim(x.sku_status)) AS sku_status, h.change_time AS valid_from, h.valid_to
      FROM h JOIN (SELECT DISTINCT binlog_offset, list_price, sku_status FROM sku_changes) x ON x.binlog_offset = h.latest
      WHERE state <> 'gone')
SELECT sku_id, row_number() OVER (PARTITION BY sku_id ORDER BY valid_from) AS version_no, list_price, sku_status, valid_from, valid_to
FROM v
