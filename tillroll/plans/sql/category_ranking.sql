-- needs: category_sales
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, total_revenue
FROM category_sales
