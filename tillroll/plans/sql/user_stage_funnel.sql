-- needs: events_timed
SELECT 1 AS step, 'view' AS stage,
       CAST((SELECT COUNT(DISTINCT user_id) FROM events_timed WHERE event_type = 'view') AS BIGINT) AS users
UNION ALL
SELECT 2, 'cart', CAST((
  SELECT COUNT(DISTINCT e.user_id) FROM events_timed e
  JOIN (SELECT user_id, MIN(event_timestamp) AS fv FROM events_timed WHERE event_type = 'view' GROUP BY user_id) v
    ON e.user_id = v.user_id
  WHERE e.event_type = 'cart' AND e.event_timestamp >= v.fv) AS BIGINT)
UNION ALL
SELECT 3, 'purchase', CAST((
  SELECT COUNT(DISTINCT p.user_id) FROM events_timed p
  JOIN (SELECT e.user_id, MIN(e.event_timestamp) AS fc FROM events_timed e
        JOIN (SELECT user_id, MIN(event_timestamp) AS fv FROM events_timed WHERE event_type = 'view' GROUP BY user_id) v
          ON e.user_id = v.user_id
        WHERE e.event_type = 'cart' AND e.event_timestamp >= v.fv GROUP BY e.user_id) c
    ON p.user_id = c.user_id
  WHERE p.event_type = 'purchase' AND p.event_timestamp >= c.fc) AS BIGINT)
