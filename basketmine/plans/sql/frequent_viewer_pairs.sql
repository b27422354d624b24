-- Female viewer pairs held by at least ceil(0.03 x baskets) film baskets.
WITH m AS (
  SELECT DISTINCT movie_id AS basket_id, user_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'F')
),
params AS (SELECT CAST(ceil(0.03 * count(DISTINCT basket_id)) AS BIGINT) AS s FROM m),
fi AS (SELECT item FROM m GROUP BY item HAVING count(*) >= (SELECT s FROM params)),
fm AS (SELECT * FROM m WHERE item IN (SELECT item FROM fi))
SELECT a.item AS first, b.item AS second, count(*) AS support
FROM fm a JOIN fm b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY a.item, b.item
HAVING count(*) >= (SELECT s FROM params)
