-- needs: orders_clean, events_clean
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, COALESCE(t.event_type, 'none') AS touch_type,
       CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(round(SUM(CAST(o.total_amount AS DECIMAL(28,6))), 2) AS DOUBLE) AS amount,
       AVG(epoch_us(o.order_date) - epoch_us(t.event_timestamp)) / 3600000000 AS avg_hours
FROM orders_clean o
LEFT JOIN (
  SELECT o.order_id, max_by(e, (e.event_timestamp, e.event_id)) AS e
  FROM orders_clean o JOIN events_clean e ON e.user_id = o.user_id
   AND e.event_type IN ('view', 'cart', 'wishlist')
   AND e.event_timestamp BETWEEN o.order_date - INTERVAL 7 DAY AND o.order_date
  GROUP BY o.order_id
) m ON m.order_id = o.order_id
LEFT JOIN events_clean t ON t.event_id = m.e.event_id
WHERE o.order_date IS NOT NULL
GROUP BY ALL
