-- needs: order_items_clean, orders_clean, products_clean, users_clean
SELECT reason, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(CAST(round(CAST(item_price AS DECIMAL(20,6)) * CAST(quantity AS DECIMAL(10,0)), 2) * 100 AS BIGINT))
            AS DOUBLE) / 100 AS lost_revenue
FROM (
  SELECT i.*, CASE WHEN i.order_id NOT IN (SELECT order_id FROM orders_clean) THEN 'unknown_order'
                   WHEN i.product_id NOT IN (SELECT product_id FROM products_clean) THEN 'unknown_product'
                   WHEN i.user_id IS NULL OR i.user_id NOT IN (SELECT user_id FROM users_clean) THEN 'unknown_user'
              END AS reason
  FROM order_items_clean i
) t
WHERE reason IS NOT NULL
GROUP BY reason
