-- Per UTC month, film sets held by at least ceil(0.3 x month baskets) (male viewer, month) baskets.
WITH RECURSIVE
m AS (
  SELECT DISTINCT strftime(rated_at, '%Y-%m') AS month, user_id AS basket_id, movie_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
),
thr AS (SELECT month, CAST(ceil(0.3 * count(DISTINCT basket_id)) AS BIGINT) AS s FROM m GROUP BY month),
occ AS (
  SELECT x.month, x.basket_id, x.items, x.last_item, x.support FROM (
    SELECT month, basket_id, [item] AS items, item AS last_item,
           count(*) OVER (PARTITION BY month, item) AS support
    FROM m
  ) x JOIN thr t ON t.month = x.month WHERE x.support >= t.s
  UNION ALL
  SELECT x.month, x.basket_id, x.items, x.last_item, x.support FROM (
    SELECT o.month, o.basket_id, list_append(o.items, n.item) AS items, n.item AS last_item,
           count(*) OVER (PARTITION BY o.month, o.items, n.item) AS support
    FROM occ o JOIN m n ON n.month = o.month AND n.basket_id = o.basket_id AND n.item > o.last_item
  ) x JOIN thr t ON t.month = x.month WHERE x.support >= t.s
),
fs AS (SELECT DISTINCT month, items AS itemset, CAST(len(items) AS INTEGER) AS k, support FROM occ)
SELECT month, itemset, k, support FROM fs
