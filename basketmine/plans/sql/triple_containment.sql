-- Male viewers' baskets and the pruned triples they hold.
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
),
pt AS (
  SELECT [x.first, x.second, y.second] AS itemset
  FROM fp x JOIN fp y ON x.first = y.first AND x.second < y.second
  JOIN fp z ON z.first = x.second AND z.second = y.second
),
b AS (SELECT basket_id, list(item) AS items FROM m GROUP BY basket_id)
SELECT b.basket_id, pt.itemset FROM b JOIN pt ON list_has_all(b.items, pt.itemset)
