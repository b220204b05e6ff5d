-- needs: users_clean, orders_clean
SELECT user_id, name, email, city FROM users_clean
WHERE user_id NOT IN (SELECT user_id FROM orders_clean)
