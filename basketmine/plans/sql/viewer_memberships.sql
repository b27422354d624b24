-- Distinct (film, female viewer) pairs.
WITH m AS (
  SELECT DISTINCT movie_id AS basket_id, user_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'F')
)
SELECT basket_id, item FROM m
