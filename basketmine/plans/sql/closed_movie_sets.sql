-- Frequent film sets with no frequent superset of equal support.
WITH RECURSIVE
m AS (
  SELECT DISTINCT user_id AS basket_id, movie_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
),
params AS (SELECT CAST(ceil(0.3 * count(DISTINCT basket_id)) AS BIGINT) AS s FROM m),
occ AS (
  SELECT * FROM (
    SELECT basket_id, [item] AS items, item AS last_item,
           count(*) OVER (PARTITION BY item) AS support
    FROM m
  ) WHERE support >= (SELECT s FROM params)
  UNION ALL
  SELECT * FROM (
    SELECT o.basket_id, list_append(o.items, n.item) AS items, n.item AS last_item,
           count(*) OVER (PARTITION BY o.items, n.item) AS support
    FROM occ o JOIN m n ON n.basket_id = o.basket_id AND n.item > o.last_item
  ) WHERE support >= (SELECT s FROM params)
),
fs AS (SELECT DISTINCT items AS itemset, CAST(len(items) AS INTEGER) AS k, support FROM occ)
SELECT f.itemset, f.k, f.support FROM fs f
WHERE NOT EXISTS (
  SELECT 1 FROM fs z WHERE z.k > f.k AND z.support = f.support AND list_has_all(z.itemset, f.itemset)
)
