-- needs: events_clean
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, user_id ASC) AS INTEGER) AS rank, user_id, event_count,
       CAST((2 * event_count * 10000 + total) // (2 * total) AS DOUBLE) / 100 AS share_pct,
       CAST((2 * views * 10000 + event_count) // (2 * event_count) AS DOUBLE) / 100 AS view_pct
FROM (
  SELECT user_id, CAST(COUNT(*) AS BIGINT) AS event_count, COUNT(*) FILTER (WHERE event_type = 'view') AS views,
         (SELECT COUNT(*) FROM events_clean) AS total
  FROM events_clean GROUP BY user_id
) t
ORDER BY event_count DESC, user_id ASC
LIMIT 20
