-- needs: reviews_clean
SELECT stars, CAST(rank AS INTEGER) AS rank, word, review_count
FROM (
  SELECT stars, word, review_count,
         row_number() OVER (PARTITION BY stars ORDER BY review_count DESC, word ASC) AS rank
  FROM (
    SELECT stars, word, CAST(COUNT(*) AS BIGINT) AS review_count
    FROM (
      SELECT DISTINCT review_id, CAST(rating AS INTEGER) AS stars, lower(unnest(regexp_extract_all(review_text, '\p{L}+'))) AS word
      FROM reviews_clean WHERE review_text IS NOT NULL AND rating IN (1.0, 2.0, 3.0, 4.0, 5.0)
    ) w
    GROUP BY stars, word
  ) c
) r
WHERE rank <= 20
