-- Each candidate's support over all baskets.
WITH RECURSIVE
m AS (
  SELECT DISTINCT user_id AS basket_id, movie_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
),
params AS (SELECT CAST(ceil(0.5 * count(DISTINCT basket_id)) AS BIGINT) AS s FROM m),
occ AS (
  SELECT * FROM (
    SELECT basket_id % 4 AS chunk_id, basket_id, [item] AS items, item AS last_item,
           count(*) OVER (PARTITION BY basket_id % 4, item) AS support
    FROM m
  ) WHERE support * 4 >= (SELECT s FROM params)
  UNION ALL
  SELECT * FROM (
    SELECT o.chunk_id, o.basket_id, list_append(o.items, n.item) AS items, n.item AS last_item,
           count(*) OVER (PARTITION BY o.chunk_id, o.items, n.item) AS support
    FROM occ o JOIN m n ON n.basket_id = o.basket_id AND n.item > o.last_item
  ) WHERE support * 4 >= (SELECT s FROM params)
),
local_sets AS (
  SELECT DISTINCT CAST(chunk_id AS BIGINT) AS chunk_id, items AS itemset, CAST(len(items) AS INTEGER) AS k, support
  FROM occ
),
cands AS (SELECT DISTINCT itemset, k FROM local_sets),
b AS (SELECT basket_id, list(item) AS items FROM m GROUP BY basket_id),
held AS (
  SELECT CAST(b.basket_id % 4 AS BIGINT) AS chunk_id, c.itemset, c.k
  FROM b JOIN cands c ON list_has_all(b.items, c.itemset)
)
SELECT itemset, k, count(*) AS support FROM held GROUP BY itemset, k
