-- needs: line_cents
SELECT 'year_category' AS level, order_year, category, CAST(SUM(cents) AS DOUBLE) / 100 AS revenue,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM line_cents GROUP BY order_year, category
UNION ALL
SELECT 'year', order_year, NULL, CAST(SUM(cents) AS DOUBLE) / 100, CAST(COUNT(*) AS BIGINT)
FROM line_cents GROUP BY order_year
UNION ALL
SELECT 'all', NULL, NULL, CAST(SUM(cents) AS DOUBLE) / 100, CAST(COUNT(*) AS BIGINT) FROM line_cents
