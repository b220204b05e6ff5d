-- needs: line_cents
SELECT gender, category, CAST(c AS DOUBLE) / 100 AS revenue,
       CASE WHEN g <> 0 THEN
         CAST(sign(COALESCE(c, 0) * g) * ((2 * abs(CAST(COALESCE(c, 0) AS HUGEINT)) * 10000 + abs(g)) // (2 * abs(g)))
              AS DOUBLE) / 100 END AS pct_of_gender
FROM (
  SELECT gender, category, SUM(cents) AS c,
         SUM(COALESCE(SUM(cents), 0)) OVER (PARTITION BY gender) AS g
  FROM line_cents GROUP BY gender, category
) t
