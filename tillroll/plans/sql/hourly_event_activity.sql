-- needs: events_timed
SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour_of_day, event_type, CAST(COUNT(*) AS BIGINT) AS event_count,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM events_timed GROUP BY 1, 2
