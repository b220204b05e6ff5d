-- needs: event_sessions
SELECT CAST(session_start AS DATE) AS session_date, CAST(COUNT(*) AS BIGINT) AS sessions,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users, AVG(event_count) AS avg_events,
       AVG((epoch_us(session_end) - epoch_us(session_start)) / 1000000.0) AS avg_duration_seconds
FROM event_sessions GROUP BY 1
