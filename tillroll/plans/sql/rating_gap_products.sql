-- needs: product_review_summary
SELECT product_id, product_name, rated_count, avg_review_rating, product_rating,
       avg_review_rating - product_rating AS gap
FROM product_review_summary
WHERE rated_count >= 5 AND product_rating IS NOT NULL AND abs(avg_review_rating - product_rating) >= 1.0
