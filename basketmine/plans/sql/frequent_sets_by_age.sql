-- Per age band, film sets held by at least ceil(0.3 x band baskets) of the band's viewers.
WITH RECURSIVE
m AS (
  SELECT DISTINCT v.age, r.user_id AS basket_id, r.movie_id AS item
  FROM ratings r JOIN (SELECT DISTINCT user_id, age FROM viewers WHERE age IS NOT NULL) v ON v.user_id = r.user_id
  WHERE r.movie_id IS NOT NULL
),
thr AS (SELECT age, CAST(ceil(0.3 * count(DISTINCT basket_id)) AS BIGINT) AS s FROM m GROUP BY age),
occ AS (
  SELECT x.age, x.basket_id, x.items, x.last_item, x.support FROM (
    SELECT age, basket_id, [item] AS items, item AS last_item,
           count(*) OVER (PARTITION BY age, item) AS support
    FROM m
  ) x JOIN thr t ON t.age = x.age WHERE x.support >= t.s
  UNION ALL
  SELECT x.age, x.basket_id, x.items, x.last_item, x.support FROM (
    SELECT o.age, o.basket_id, list_append(o.items, n.item) AS items, n.item AS last_item,
           count(*) OVER (PARTITION BY o.age, o.items, n.item) AS support
    FROM occ o JOIN m n ON n.age = o.age AND n.basket_id = o.basket_id AND n.item > o.last_item
  ) x JOIN thr t ON t.age = x.age WHERE x.support >= t.s
),
fs AS (SELECT DISTINCT age, items AS itemset, CAST(len(items) AS INTEGER) AS k, support FROM occ)
SELECT age, itemset, k, support FROM fs
