-- Rating rows with an unknown viewer, else an unknown film, with the reason.
SELECT user_id, movie_id, rating, rated_at, received_at,
  CASE WHEN user_id NOT IN (SELECT user_id FROM viewers) THEN 'unknown_user' ELSE 'unknown_movie' END AS reason
FROM ratings
WHERE user_id NOT IN (SELECT user_id FROM viewers)
   OR (movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM films))
