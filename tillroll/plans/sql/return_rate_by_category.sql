-- needs: order_details
SELECT category, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE order_status = 'RETURNED') AS BIGINT) AS returned_lines,
       CAST(COUNT(*) FILTER (WHERE order_status = 'CANCELLED') AS BIGINT) AS cancelled_lines,
       COUNT(*) FILTER (WHERE order_status = 'RETURNED') / COUNT(*) AS return_rate,
       COUNT(*) FILTER (WHERE order_status = 'CANCELLED') / COUNT(*) AS cancel_rate
FROM order_details
GROUP BY category
