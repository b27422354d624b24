-- Films held by at least 5% of the male viewers' baskets, with exact support.
WITH m AS (
  SELECT DISTINCT user_id AS basket_id, movie_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
),
nb AS (SELECT count(DISTINCT basket_id) AS n FROM m)
SELECT item AS movie_id, count(*) AS est_support FROM m GROUP BY item
HAVING count(*) >= 0.05 * (SELECT n FROM nb)
