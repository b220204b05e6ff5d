SELECT CAST(month AS DATE) AS month, order_status, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(round(SUM(CAST(total_amount AS DECIMAL(28,6))), 2) AS DOUBLE) AS amount
FROM (
  SELECT m.month, upper(trim(o.order_status, ' ')) AS order_status, o.total_amount,
         row_number() OVER (PARTITION BY m.month, o.order_id ORDER BY o.updated_at DESC) AS newest
  FROM (SELECT unnest(generate_series(date_trunc('month', MIN(updated_at)), MAX(updated_at), INTERVAL 1 MONTH)) AS month
        FROM shop_orders WHERE order_id IS NOT NULL AND user_id IS NOT NULL) m
  JOIN shop_orders o ON o.updated_at < m.month + INTERVAL 1 MONTH
  WHERE o.order_id IS NOT NULL AND o.user_id IS NOT NULL
) s
WHERE newest = 1
GROUP BY 1, 2
