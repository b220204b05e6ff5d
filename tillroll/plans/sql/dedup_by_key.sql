SELECT user_id, name, email, gender, city
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY name ASC NULLS LAST, email ASC NULLS LAST,
                               gender ASC NULLS LAST, city ASC NULLS LAST) AS rn
  FROM shoppers
) s
WHERE rn = 1
