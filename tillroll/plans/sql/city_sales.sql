-- needs: line_cents
SELECT city, CAST(SUM(cents) AS DOUBLE) / 100 AS total_revenue,
       CAST(COUNT(*) AS BIGINT) AS total_orders,
       CASE WHEN COUNT(cents) > 0 THEN
         CAST(sign(SUM(cents)) * ((2 * abs(SUM(cents)) + COUNT(cents)) // (2 * COUNT(cents))) AS DOUBLE) / 100 END
         AS avg_order_value
FROM line_cents
GROUP BY city
