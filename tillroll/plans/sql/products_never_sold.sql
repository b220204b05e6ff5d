-- needs: products_clean, order_details
SELECT product_id, product_name, category, price FROM products_clean
WHERE product_id NOT IN (SELECT product_id FROM order_details)
