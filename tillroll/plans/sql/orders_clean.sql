SELECT order_id, user_id,
       CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$')
            THEN try_strptime(order_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) END AS order_date,
       upper(trim(order_status, ' ')) AS order_status, total_amount, updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
  FROM shop_orders
  WHERE order_id IS NOT NULL AND user_id IS NOT NULL
) s
WHERE rn = 1
