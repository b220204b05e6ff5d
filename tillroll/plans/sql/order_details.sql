-- needs: order_items_clean, orders_clean, products_clean, users_clean
SELECT i.user_id, i.product_id, i.order_id, i.order_item_id, i.quantity, i.item_price,
       o.user_id AS user_id_6, o.order_date, o.order_status, o.total_amount, o.updated_at,
       p.product_name, p.category, p.price, p.rating,
       u.name, u.email, u.gender, u.city,
       CAST(round(CAST(i.item_price AS DECIMAL(20,6)) * CAST(i.quantity AS DECIMAL(10,0)), 2) AS DOUBLE) AS total_item_price,
       CAST(year(o.order_date) AS INTEGER) AS order_year,
       CAST(month(o.order_date) AS INTEGER) AS order_month,
       CAST(day(o.order_date) AS INTEGER) AS order_day
FROM order_items_clean i
JOIN orders_clean o ON i.order_id = o.order_id
JOIN products_clean p ON i.product_id = p.product_id
JOIN users_clean u ON i.user_id = u.user_id
