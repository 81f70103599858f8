WITH d AS (SELECT *, CAST(line_amount * 100 AS BIGINT) AS cents FROM order_details)
SELECT detail_id,
       CASE WHEN quantity <> 0 THEN CAST(
            sign(cents) * sign(quantity) * ((2 * abs(cents) + abs(quantity)) // (2 * abs(quantity)))
            AS DECIMAL(18, 0)) / 100 END AS price_per_item,
       CASE WHEN line_amount > 0 THEN CAST(floor(log10(CAST(line_amount AS DOUBLE))) AS INTEGER) END AS magnitude,
       CAST(ceil(unit_price) AS BIGINT) AS price_ceil,
       CAST(((sku_id % 16) + 16) % 16 AS INTEGER) AS sku_slot
FROM d
