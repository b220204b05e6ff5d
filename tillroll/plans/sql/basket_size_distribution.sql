-- needs: order_details
SELECT lines_per_order, CAST(COUNT(*) AS BIGINT) AS order_count
FROM (SELECT order_id, CAST(COUNT(*) AS BIGINT) AS lines_per_order FROM order_details GROUP BY order_id) t
GROUP BY lines_per_order
