-- needs: events_timed
SELECT CAST(event_timestamp AS DATE) AS event_date, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_timestamp) > 3600000000) AS BIGINT) AS late_events,
       CAST(floor(MAX(epoch_us(received_at) - epoch_us(event_timestamp)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM events_timed GROUP BY 1
