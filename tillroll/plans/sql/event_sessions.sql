-- needs: events_timed
SELECT user_id, CAST(session_index AS INTEGER) AS session_index, MIN(event_timestamp) AS session_start,
       MAX(event_timestamp) AS session_end, CAST(COUNT(*) AS BIGINT) AS event_count,
       CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views
FROM (
  SELECT *, 1 + SUM(CASE WHEN prev IS NOT NULL AND event_timestamp - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS session_index
  FROM (SELECT *, lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS prev FROM events_timed) a
) b
GROUP BY user_id, session_index
