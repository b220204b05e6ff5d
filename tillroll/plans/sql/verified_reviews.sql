-- needs: reviews_clean, order_details
SELECT r.review_id, r.product_id, r.user_id, r.rating, p.order_id IS NOT NULL AS verified, p.order_id,
       CAST(date_diff('day', CAST(p.order_date AS DATE), CAST(r.review_date AS DATE)) AS INTEGER) AS days_after_purchase
FROM reviews_clean r
LEFT JOIN (
  SELECT r.review_id, d.order_id, d.order_date,
         row_number() OVER (PARTITION BY r.review_id ORDER BY d.order_date DESC, d.order_id DESC) AS place
  FROM reviews_clean r JOIN order_details d ON d.user_id = r.user_id AND d.product_id = r.product_id
   AND d.order_status IS DISTINCT FROM 'CANCELLED' AND CAST(d.order_date AS DATE) <= CAST(r.review_date AS DATE)
) p ON p.review_id = r.review_id AND p.place = 1
