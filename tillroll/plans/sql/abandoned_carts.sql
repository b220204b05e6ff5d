-- needs: events_timed
SELECT CAST(c.event_timestamp AS DATE) AS cart_date, CAST(COUNT(*) AS BIGINT) AS carts,
       CAST(COUNT(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM events_timed p WHERE p.user_id = c.user_id AND p.event_type = 'purchase'
           AND p.event_timestamp >= c.event_timestamp AND p.event_timestamp <= c.event_timestamp + INTERVAL 24 HOUR
       )) AS BIGINT) AS abandoned
FROM events_timed c WHERE c.event_type = 'cart'
GROUP BY 1
