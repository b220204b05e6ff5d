-- needs: monthly_sales
SELECT order_year, order_month,
       CASE WHEN order_year IS NOT NULL AND order_month IS NOT NULL
            THEN printf('%04d-%02d', order_year, order_month) END AS month_label,
       total_revenue
FROM monthly_sales
ORDER BY order_year ASC NULLS LAST, order_month ASC NULLS LAST
