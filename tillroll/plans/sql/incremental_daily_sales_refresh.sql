-- needs: daily_category_sales
SELECT * FROM daily_category_sales
