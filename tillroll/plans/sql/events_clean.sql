SELECT event_id, user_id, product_id, lower(trim(event_type, ' ')) AS event_type, event_timestamp, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at ASC) AS rn
  FROM user_events
  WHERE event_id IS NOT NULL AND user_id IS NOT NULL
) s
WHERE rn = 1
