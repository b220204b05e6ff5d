-- needs: monthly_sales, customer_summary
SELECT CAST(COALESCE(SUM(CAST(round(total_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_revenue,
       CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM customer_summary) AS total_customers,
       CASE WHEN COALESCE(SUM(total_orders), 0) > 0 THEN
         CAST(sign(SUM(CAST(round(total_revenue * 100) AS BIGINT)))
              * ((2 * abs(COALESCE(SUM(CAST(round(total_revenue * 100) AS BIGINT)), 0)) + SUM(total_orders))
                 // (2 * SUM(total_orders))) AS DOUBLE) / 100
       ELSE 0.0 END AS avg_order_value
FROM monthly_sales
