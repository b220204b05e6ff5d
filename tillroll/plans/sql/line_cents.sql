-- needs: order_details
SELECT *, CAST(round(total_item_price * 100) AS BIGINT) AS cents FROM order_details
