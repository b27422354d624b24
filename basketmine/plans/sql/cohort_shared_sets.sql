-- Film sets frequent (30% of baskets) among male and among female viewers alike.
WITH RECURSIVE
m AS (
  SELECT DISTINCT v.gender AS cohort, r.user_id AS basket_id, r.movie_id AS item
  FROM ratings r JOIN (SELECT DISTINCT user_id, gender FROM viewers WHERE gender IN ('M', 'F')) v ON v.user_id = r.user_id
  WHERE r.movie_id IS NOT NULL
),
thr AS (SELECT cohort, CAST(ceil(0.3 * count(DISTINCT basket_id)) AS BIGINT) AS s FROM m GROUP BY cohort),
occ AS (
  SELECT x.cohort, x.basket_id, x.items, x.last_item, x.support FROM (
    SELECT cohort, basket_id, [item] AS items, item AS last_item,
           count(*) OVER (PARTITION BY cohort, item) AS support
    FROM m
  ) x JOIN thr t ON t.cohort = x.cohort WHERE x.support >= t.s
  UNION ALL
  SELECT x.cohort, x.basket_id, x.items, x.last_item, x.support FROM (
    SELECT o.cohort, o.basket_id, list_append(o.items, n.item) AS items, n.item AS last_item,
           count(*) OVER (PARTITION BY o.cohort, o.items, n.item) AS support
    FROM occ o JOIN m n ON n.cohort = o.cohort AND n.basket_id = o.basket_id AND n.item > o.last_item
  ) x JOIN thr t ON t.cohort = x.cohort WHERE x.support >= t.s
),
fs AS (SELECT DISTINCT cohort, items AS itemset, CAST(len(items) AS INTEGER) AS k, support FROM occ)
SELECT a.itemset, a.k, a.support AS support_m, b.support AS support_f
FROM fs a JOIN fs b ON a.itemset = b.itemset AND a.cohort = 'M' AND b.cohort = 'F'
