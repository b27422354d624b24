-- Films held by at least ceil(0.3 x baskets) male viewers' baskets.
WITH m AS (
  SELECT DISTINCT user_id AS basket_id, movie_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
),
params AS (SELECT CAST(ceil(0.3 * count(DISTINCT basket_id)) AS BIGINT) AS s FROM m)
SELECT item AS movie_id, count(*) AS support FROM m GROUP BY item
HAVING count(*) >= (SELECT s FROM params)
