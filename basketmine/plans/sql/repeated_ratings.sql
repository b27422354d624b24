-- (viewer, film) pairs with more than one rating row.
SELECT user_id, movie_id, count(*) AS "rows", count(DISTINCT rating) AS distinct_ratings,
  min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE movie_id IS NOT NULL
GROUP BY user_id, movie_id HAVING count(*) > 1
