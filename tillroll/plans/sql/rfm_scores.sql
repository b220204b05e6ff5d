-- needs: customer_order_history
SELECT user_id, recency_days, frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC, user_id ASC) AS INTEGER) AS r_score,
       CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, user_id ASC) AS INTEGER) AS f_score,
       CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, user_id ASC) AS INTEGER) AS m_score
FROM (
  SELECT user_id, CAST(date_diff('day', CAST(last_order_at AS DATE), DATE '2025-01-01') AS INTEGER) AS recency_days,
         distinct_orders AS frequency, total_spent AS monetary
  FROM customer_order_history WHERE last_order_at IS NOT NULL AND total_spent IS NOT NULL
) t
