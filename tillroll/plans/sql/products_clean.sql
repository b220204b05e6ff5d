SELECT product_id, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category, price,
       CASE WHEN regexp_matches(trim(rating, ' '), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
            THEN CAST(trim(rating, ' ') AS DOUBLE) END AS rating
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS LAST,
                               category ASC NULLS LAST, price ASC NULLS LAST, rating ASC NULLS LAST) AS rn
  FROM products
  WHERE product_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
) s
WHERE rn = 1
