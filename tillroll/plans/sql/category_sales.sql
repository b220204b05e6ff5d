-- needs: line_cents
SELECT category, CAST(SUM(cents) AS DOUBLE) / 100 AS total_revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_units_sold, CAST(COUNT(*) AS BIGINT) AS total_orders
FROM line_cents
GROUP BY category
