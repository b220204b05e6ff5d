-- needs: events_clean
SELECT product_id, views, carts, purchases,
       CASE WHEN views > 0 THEN CAST((2 * purchases * 10000 + views) // (2 * views) AS DOUBLE) / 100 END
         AS view_to_purchase_pct
FROM (
  SELECT product_id, CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
         CAST(COUNT(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts,
         CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
  FROM events_clean WHERE product_id IS NOT NULL GROUP BY product_id
) t
