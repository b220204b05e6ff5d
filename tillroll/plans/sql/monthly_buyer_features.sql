-- needs: events_clean
SELECT CAST(m.month AS DATE) AS month, o.user_id, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (upper(trim(o.order_status, ' ')) = 'RETURNED') AS BIGINT) AS returned_orders,
       CAST(round(SUM(CASE WHEN NOT isnan(o.total_amount) THEN CAST(o.total_amount AS DECIMAL(28,6)) END), 2) AS DOUBLE) AS amount,
       CAST((epoch_us(m.cut_off) - epoch_us(MAX(o.ordered))) // 86400000000 AS INTEGER) AS days_since_order,
       CAST((SELECT COUNT(*) FROM events_clean e WHERE e.user_id = o.user_id AND e.received_at < m.cut_off
             AND e.event_timestamp >= m.cut_off - INTERVAL 30 DAY AND e.event_timestamp < m.cut_off) AS BIGINT) AS events_30d
FROM (
  SELECT month, month + INTERVAL 1 MONTH AS cut_off
  FROM (SELECT unnest(generate_series(date_trunc('month', MIN(updated_at)), date_trunc('month', MAX(updated_at)), INTERVAL 1 MONTH)) AS month
        FROM shop_orders)
) m
JOIN LATERAL (
  SELECT DISTINCT ON (order_id) *,
         CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$')
              THEN try_strptime(order_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) END AS ordered
  FROM shop_orders
  WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND updated_at < m.cut_off
  ORDER BY order_id, updated_at DESC
) o ON o.ordered < m.cut_off
GROUP BY m.month, m.cut_off, o.user_id
