-- needs: top_products
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, total_revenue
FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id ASC) AS rank
  FROM top_products WHERE category IS NOT NULL AND total_revenue IS NOT NULL
) t
WHERE rank <= 3
