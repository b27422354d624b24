-- Distinct 3-sets: a frequent film pair plus one frequent film not in it.
WITH m AS (
  SELECT DISTINCT user_id AS basket_id, movie_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
),
params AS (SELECT CAST(ceil(0.3 * count(DISTINCT basket_id)) AS BIGINT) AS s FROM m),
fi AS (SELECT item FROM m GROUP BY item HAVING count(*) >= (SELECT s FROM params)),
fm AS (SELECT * FROM m WHERE item IN (SELECT item FROM fi)),
fp AS (
  SELECT a.item AS first, b.item AS second
  FROM fm a JOIN fm b ON a.basket_id = b.basket_id AND a.item < b.item
  GROUP BY a.item, b.item HAVING count(*) >= (SELECT s FROM params)
)
SELECT DISTINCT list_sort([p.first, p.second, f.item]) AS itemset
FROM fp p JOIN fi f ON f.item <> p.first AND f.item <> p.second
