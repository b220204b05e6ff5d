-- needs: order_details
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS orders_together
FROM (SELECT DISTINCT order_id, product_id FROM order_details) a
JOIN (SELECT DISTINCT order_id, product_id FROM order_details) b
  ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
HAVING COUNT(*) >= 2
