-- needs: city_sales
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS rank,
       city, total_revenue
FROM city_sales
ORDER BY total_revenue DESC NULLS LAST, city ASC NULLS LAST
LIMIT 10
