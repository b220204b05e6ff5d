-- needs: line_cents
SELECT order_year, order_month, order_status, CAST(SUM(cents) AS DOUBLE) / 100 AS revenue,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_orders
FROM line_cents
GROUP BY 1, 2, 3
