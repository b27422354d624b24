-- Frequent film pairs with support(ab) x baskets / (support(a) x support(b)).
WITH m AS (
  SELECT DISTINCT user_id AS basket_id, movie_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
),
params AS (SELECT CAST(ceil(0.3 * count(DISTINCT basket_id)) AS BIGINT) AS s FROM m),
nb AS (SELECT count(DISTINCT basket_id) AS n FROM m),
si AS (SELECT item, count(*) AS support FROM m GROUP BY item),
fi AS (SELECT item FROM si WHERE support >= (SELECT s FROM params)),
fm AS (SELECT * FROM m WHERE item IN (SELECT item FROM fi)),
fp AS (
  SELECT a.item AS first, b.item AS second, count(*) AS support
  FROM fm a JOIN fm b ON a.basket_id = b.basket_id AND a.item < b.item
  GROUP BY a.item, b.item HAVING count(*) >= (SELECT s FROM params)
)
SELECT p.first, p.second, p.support, p.support * (SELECT n FROM nb) / (a.support * b.support) AS lift
FROM fp p JOIN si a ON a.item = p.first JOIN si b ON b.item = p.second
