SELECT from_status, to_status, CAST(COUNT(*) AS BIGINT) AS transitions,
       AVG((epoch_us(updated_at) - epoch_us(prev)) / 3600000000.0) AS avg_hours
FROM (
  SELECT lag(status) OVER w AS from_status, status AS to_status, lag(updated_at) OVER w AS prev, updated_at
  FROM (SELECT DISTINCT order_id, updated_at, upper(trim(order_status, ' ')) AS status
        FROM shop_orders WHERE order_id IS NOT NULL) v
  WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
) t
WHERE prev IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2
