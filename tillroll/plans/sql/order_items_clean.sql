SELECT order_item_id, order_id, product_id, user_id,
       CASE WHEN quantity IS NULL OR isnan(quantity) OR abs(quantity) >= 2147483648 THEN NULL
            ELSE CAST(trunc(quantity) AS INTEGER) END AS quantity,
       item_price
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY order_id ASC NULLS LAST,
                               product_id ASC NULLS LAST, user_id ASC NULLS LAST, quantity ASC NULLS LAST,
                               item_price ASC NULLS LAST) AS rn
  FROM order_lines
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
) s
WHERE rn = 1
