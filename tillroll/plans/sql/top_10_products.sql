-- needs: top_products
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id ASC) AS INTEGER) AS rank,
       product_id, product_name, category, total_revenue
FROM top_products
ORDER BY total_revenue DESC NULLS LAST, product_id ASC
LIMIT 10
