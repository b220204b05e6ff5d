-- needs: kpi_summary
SELECT '$' || format('{:,}', CAST(round_even(CAST(total_revenue AS DECIMAL(38,2)), 0) AS HUGEINT)) AS total_revenue,
       format('{:,}', total_orders) AS total_orders,
       format('{:,}', total_customers) AS total_customers,
       '$' || format('{:,.2f}', CAST(avg_order_value AS DECIMAL(38,2))) AS avg_order_value
FROM kpi_summary
