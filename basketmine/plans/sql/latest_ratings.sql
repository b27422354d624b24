-- The latest rating row per (viewer, film).
SELECT user_id, movie_id, rating, rated_at, received_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, received_at DESC, rating DESC NULLS LAST
  ) AS rn
  FROM ratings WHERE movie_id IS NOT NULL
) WHERE rn = 1
