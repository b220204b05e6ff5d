-- needs: reviews_clean, products_clean
SELECT r.product_id, r.review_id, r.user_id, r.rating AS review_rating, r.review_text, r.review_date,
       p.product_name, p.category, p.price, p.rating AS product_rating
FROM reviews_clean r JOIN products_clean p ON r.product_id = p.product_id
