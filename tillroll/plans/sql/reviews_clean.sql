SELECT review_id, product_id, user_id,
       CASE WHEN regexp_matches(rating, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN CAST(rating AS DOUBLE) END AS rating,
       review_text,
       CASE WHEN regexp_matches(review_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$')
            THEN try_strptime(review_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) END AS review_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY product_id ASC NULLS LAST, user_id ASC NULLS LAST,
                               rating ASC NULLS LAST, review_text ASC NULLS LAST, review_date ASC NULLS LAST) AS rn
  FROM reviews
  WHERE review_id IS NOT NULL AND product_id IS NOT NULL
) s
WHERE rn = 1
