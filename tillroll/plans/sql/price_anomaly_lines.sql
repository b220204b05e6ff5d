-- needs: order_details
SELECT order_item_id, order_id, product_id, item_price, price, (item_price - price) / price AS deviation
FROM order_details
WHERE item_price IS NOT NULL AND price > 0 AND abs((item_price - price) / price) > 0.6
