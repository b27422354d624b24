-- Number of male viewers' baskets per basket width.
WITH m AS (
  SELECT DISTINCT user_id AS basket_id, movie_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
)
SELECT CAST(width AS INTEGER) AS width, count(*) AS baskets
FROM (SELECT basket_id, count(*) AS width FROM m GROUP BY basket_id) GROUP BY width
