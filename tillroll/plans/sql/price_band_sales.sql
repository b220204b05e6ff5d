-- needs: line_cents
SELECT price_band, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(cents) AS DOUBLE) / 100 AS revenue
FROM (
  SELECT *, CASE WHEN item_price < 0 THEN 'negative' WHEN item_price < 10 THEN '0-10'
                 WHEN item_price < 25 THEN '10-25' WHEN item_price < 50 THEN '25-50'
                 WHEN item_price < 100 THEN '50-100' WHEN item_price < 250 THEN '100-250'
                 WHEN item_price >= 250 THEN '250+' END AS price_band
  FROM line_cents
) t
GROUP BY price_band
