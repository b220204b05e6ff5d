-- needs: order_details
SELECT category, CAST(COUNT(*) AS BIGINT) AS intervals, AVG(days) AS avg_days, CAST(median(days) AS DOUBLE) AS median_days
FROM (
  SELECT user_id, order_id,
         date_diff('day', CAST(lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS DATE), CAST(order_date AS DATE)) AS days
  FROM (SELECT DISTINCT user_id, order_id, order_date FROM order_details WHERE order_date IS NOT NULL) o
) i
JOIN (SELECT DISTINCT user_id, order_id, category FROM order_details) c USING (user_id, order_id)
WHERE days IS NOT NULL
GROUP BY category
