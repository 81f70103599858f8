SELECT detail_id, CAST(unit_price * quantity AS DECIMAL(29, 2)) AS gross_amount,
       line_amount AS net_amount,
       CASE WHEN unit_price * quantity <> 0
            THEN CAST(discount_amount AS DOUBLE) / CAST(unit_price * quantity AS DOUBLE) END AS discount_rate,
       line_amount = 0 AS is_free
FROM order_details
