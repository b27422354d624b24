-- Rating rows (with a film) of the 'M' cohort: user_id, movie_id; repeats kept.
SELECT user_id, movie_id FROM ratings
WHERE movie_id IS NOT NULL AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
