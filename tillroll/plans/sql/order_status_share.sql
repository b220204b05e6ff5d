-- needs: order_status
SELECT order_status, order_count,
       CAST((2 * order_count * 10000 + SUM(order_count) OVER ()) // (2 * SUM(order_count) OVER ()) AS DOUBLE) / 100
         AS pct_of_orders
FROM order_status
