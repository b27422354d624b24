-- One-row audit of the rating table.
SELECT
  count(*) AS total_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeat_rows,
  count(*) FILTER (WHERE movie_id IS NULL) AS null_movie_rows,
  count(*) FILTER (WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM films)) AS unknown_movie_rows,
  count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM viewers)) AS orphan_user_rows,
  count(*) FILTER (WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)) AS bad_rating_rows,
  count(*) FILTER (WHERE rating IS NULL) AS null_rating_rows,
  count(*) FILTER (WHERE rated_at IS NULL) AS null_rated_at_rows,
  count(*) FILTER (WHERE received_at > rated_at + INTERVAL 2 DAY) AS late_rows,
  count(*) FILTER (WHERE received_at < rated_at) AS early_rows
FROM ratings
