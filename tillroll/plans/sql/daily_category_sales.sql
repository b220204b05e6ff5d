-- needs: line_cents
SELECT CAST(order_date AS DATE) AS sales_date, category, CAST(SUM(cents) AS DOUBLE) / 100 AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_orders
FROM line_cents WHERE order_date IS NOT NULL
GROUP BY 1, 2
