-- needs: order_details
SELECT a.category AS category_a, b.category AS category_b, CAST(COUNT(*) AS BIGINT) AS orders_together,
       COUNT(*) / n.orders AS support, COUNT(*) / s.orders AS confidence, (COUNT(*) / s.orders) / (t.orders / n.orders) AS lift
FROM (SELECT DISTINCT order_id, category FROM order_details) a
JOIN (SELECT DISTINCT order_id, category FROM order_details) b ON a.order_id = b.order_id AND a.category <> b.category
JOIN (SELECT category, COUNT(DISTINCT order_id) AS orders FROM order_details GROUP BY 1) s ON s.category = a.category
JOIN (SELECT category, COUNT(DISTINCT order_id) AS orders FROM order_details GROUP BY 1) t ON t.category = b.category
CROSS JOIN (SELECT COUNT(DISTINCT order_id) AS orders FROM order_details) n
GROUP BY a.category, b.category, n.orders, s.orders, t.orders
