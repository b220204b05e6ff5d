-- needs: reviews_with_products
SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,
       any_value(product_rating) AS product_rating, CAST(COUNT(*) AS BIGINT) AS review_count,
       CAST(COUNT(review_rating) AS BIGINT) AS rated_count, AVG(review_rating) AS avg_review_rating,
       CASE WHEN COUNT(review_rating) > 0 THEN COUNT(*) FILTER (WHERE review_rating <= 2) / COUNT(review_rating) END
         AS low_share
FROM reviews_with_products GROUP BY product_id
