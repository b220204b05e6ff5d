-- needs: orders_clean
SELECT order_status, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(round(SUM(CAST(total_amount AS DECIMAL(28,6))), 2) AS DOUBLE) AS total_amount
FROM orders_clean
GROUP BY order_status
