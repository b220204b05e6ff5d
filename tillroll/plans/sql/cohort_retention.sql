-- needs: orders_clean
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.order_month) AS INTEGER) AS months_since,
       CAST(COUNT(DISTINCT a.user_id) AS BIGINT) AS active_buyers, MAX(c.cohort_size) AS cohort_size
FROM (SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
      FROM orders_clean WHERE order_date IS NOT NULL) a
JOIN (SELECT user_id, cohort_month, CAST(COUNT(*) OVER (PARTITION BY cohort_month) AS BIGINT) AS cohort_size
      FROM (SELECT user_id, MIN(CAST(date_trunc('month', order_date) AS DATE)) AS cohort_month
            FROM orders_clean WHERE order_date IS NOT NULL GROUP BY user_id) f) c
  ON a.user_id = c.user_id
GROUP BY 1, 2
