-- needs: events_clean
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, common_viewers, similarity
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS rank
  FROM (
    SELECT a.product_id, b.product_id AS other_product_id, CAST(COUNT(*) AS BIGINT) AS common_viewers,
           COUNT(*) / (any_value(a.viewers) + any_value(b.viewers) - COUNT(*)) AS similarity
    FROM (SELECT *, COUNT(*) OVER (PARTITION BY product_id) AS viewers
          FROM (SELECT DISTINCT user_id, product_id FROM events_clean WHERE event_type = 'view' AND product_id IS NOT NULL)) a
    JOIN (SELECT *, COUNT(*) OVER (PARTITION BY product_id) AS viewers
          FROM (SELECT DISTINCT user_id, product_id FROM events_clean WHERE event_type = 'view' AND product_id IS NOT NULL)) b
      ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
    HAVING COUNT(*) >= 2
  )
)
WHERE rank <= 5
