-- needs: orders_clean, order_items_clean
SELECT o.order_id, o.total_amount AS header_amount, CAST(l.c AS DOUBLE) / 100 AS lines_total,
       CAST(round(CAST(o.total_amount AS DECIMAL(28,6)) - CAST(l.c AS DECIMAL(38,0)) / 100, 2) AS DOUBLE) AS difference
FROM orders_clean o
JOIN (
  SELECT order_id,
         SUM(CAST(round(CAST(item_price AS DECIMAL(20,6)) * CAST(quantity AS DECIMAL(10,0)), 2) * 100 AS BIGINT)) AS c
  FROM order_items_clean GROUP BY order_id
) l ON o.order_id = l.order_id
WHERE o.total_amount IS NOT NULL AND l.c IS NOT NULL
  AND abs(CAST(o.total_amount AS DECIMAL(28,6)) - CAST(l.c AS DECIMAL(38,0)) / 100) >= 0.005
