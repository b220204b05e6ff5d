-- needs: monthly_sales
SELECT m.order_year, m.order_month, m.total_revenue,
       CAST(SUM(COALESCE(CAST(round(m.total_revenue * 100) AS BIGINT), 0))
            OVER (ORDER BY m.order_year, m.order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100
         AS cumulative_revenue,
       CASE WHEN p.total_revenue IS NOT NULL AND p.total_revenue <> 0 AND m.total_revenue IS NOT NULL THEN
         CAST(sign((round(m.total_revenue * 100) - round(p.total_revenue * 100)) * round(p.total_revenue * 100))
              * ((2 * abs(CAST(round(m.total_revenue * 100) - round(p.total_revenue * 100) AS HUGEINT)) * 10000
                  + abs(CAST(round(p.total_revenue * 100) AS HUGEINT)))
                 // (2 * abs(CAST(round(p.total_revenue * 100) AS HUGEINT)))) AS DOUBLE) / 100 END AS mom_growth_pct
FROM monthly_sales m
LEFT JOIN monthly_sales p
  ON p.order_year * 12 + p.order_month = m.order_year * 12 + m.order_month - 1
WHERE m.order_year IS NOT NULL AND m.order_month IS NOT NULL
