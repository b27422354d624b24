-- Per female viewer, the number of distinct films rated.
WITH m AS (
  SELECT DISTINCT movie_id AS basket_id, user_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'F')
)
SELECT item AS user_id, count(*) AS support FROM m GROUP BY item
