-- Genre sets held by at least ceil(0.01 x baskets) films.
WITH RECURSIVE
m AS (
  SELECT DISTINCT basket_id, item FROM (
    SELECT movie_id AS basket_id, trim(unnest(string_split(genres, '|'))) AS item FROM films
  ) WHERE item <> '' AND item <> '(no genres listed)'
),
params AS (SELECT CAST(ceil(0.01 * count(DISTINCT basket_id)) AS BIGINT) AS s FROM m),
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
SELECT itemset, k, support FROM fs
