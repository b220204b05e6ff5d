WITH recent AS (
  SELECT user_id FROM shop_orders WHERE updated_at >= TIMESTAMP '2024-07-01'
  UNION SELECT user_id FROM user_events WHERE received_at >= TIMESTAMP '2024-07-01'
  UNION SELECT user_id FROM reviews
  WHERE COALESCE(CASE WHEN regexp_matches(review_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$')
    THEN try_strptime(review_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) END, TIMESTAMP '9999-01-01') >= TIMESTAMP '2024-07-01'
),
inactive AS (SELECT DISTINCT user_id FROM shoppers WHERE user_id NOT IN (SELECT user_id FROM recent WHERE user_id IS NOT NULL)),
named AS (
  SELECT 'shoppers' AS "table", user_id FROM shoppers
  UNION ALL SELECT 'shop_orders', user_id FROM shop_orders
  UNION ALL SELECT 'order_lines', user_id FROM order_lines
  UNION ALL SELECT 'reviews', user_id FROM reviews
  UNION ALL SELECT 'user_events', user_id FROM user_events
)
SELECT "table", CAST(COUNT(*) AS BIGINT) AS rows_before,
       CAST(COUNT(*) FILTER (WHERE user_id IN (SELECT user_id FROM inactive)) AS BIGINT) AS rows_deleted
FROM named GROUP BY "table"
