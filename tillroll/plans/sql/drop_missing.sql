SELECT * FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
