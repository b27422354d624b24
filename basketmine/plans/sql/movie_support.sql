-- Per film, the number of distinct male viewers who rated it.
WITH m AS (
  SELECT DISTINCT user_id AS basket_id, movie_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
)
SELECT item AS movie_id, count(*) AS support FROM m GROUP BY item
