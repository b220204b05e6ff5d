-- needs: events_clean
SELECT event_type, CAST(COUNT(*) AS BIGINT) AS event_count FROM events_clean GROUP BY event_type
