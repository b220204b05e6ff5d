-- needs: events_clean
SELECT * FROM events_clean WHERE event_timestamp IS NOT NULL
