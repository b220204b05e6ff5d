-- needs: line_cents
SELECT sales_date, CAST(c AS DOUBLE) / 100 AS revenue,
       AVG(CAST(c AS DOUBLE)) OVER (ORDER BY sales_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 100 AS avg_7d
FROM (
  SELECT CAST(d.sales_date AS DATE) AS sales_date, COALESCE(s.c, 0) AS c
  FROM (SELECT unnest(generate_series(MIN(CAST(order_date AS DATE)), MAX(CAST(order_date AS DATE)), INTERVAL 1 DAY)) AS sales_date
        FROM line_cents WHERE order_date IS NOT NULL) d
  LEFT JOIN (SELECT CAST(order_date AS DATE) AS sales_date, SUM(cents) AS c FROM line_cents
             WHERE order_date IS NOT NULL GROUP BY 1) s
    ON CAST(d.sales_date AS DATE) = s.sales_date
) t
