SELECT user_id, trim(name, ' ') AS name, lower(trim(email, ' ')) AS email,
       upper(trim(gender, ' ')) AS gender, trim(city, ' ') AS city
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY name ASC NULLS LAST, email ASC NULLS LAST,
                               gender ASC NULLS LAST, city ASC NULLS LAST) AS rn
  FROM shoppers
  WHERE user_id IS NOT NULL AND email IS NOT NULL
) s
WHERE rn = 1
