-- needs: line_cents
SELECT user_id, MIN(order_date) AS first_order_at, MAX(order_date) AS last_order_at,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_orders, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(cents) AS DOUBLE) / 100 AS total_spent
FROM line_cents GROUP BY user_id
