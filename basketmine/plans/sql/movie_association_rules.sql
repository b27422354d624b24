-- Rules X -> y from frequent film sets with confidence >= 0.6, with lift.
WITH RECURSIVE
m AS (
  SELECT DISTINCT user_id AS basket_id, movie_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
),
params AS (SELECT CAST(ceil(0.3 * count(DISTINCT basket_id)) AS BIGINT) AS s FROM m),
nb AS (SELECT count(DISTINCT basket_id) AS n FROM m),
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
fs AS (SELECT DISTINCT items AS itemset, CAST(len(items) AS INTEGER) AS k, support FROM occ),
split AS (
  SELECT z.itemset, z.support, y.item AS consequent, list_filter(z.itemset, lambda x: x <> y.item) AS antecedent
  FROM fs z, (SELECT unnest(itemset) AS item, itemset AS src FROM fs WHERE k >= 2) y
  WHERE y.src = z.itemset
),
rules AS (
  SELECT s.antecedent, s.consequent, s.support,
         s.support / x.support AS confidence,
         s.support / x.support * (SELECT n FROM nb) / y.support AS lift
  FROM split s
  JOIN fs x ON x.itemset = s.antecedent
  JOIN fs y ON y.itemset = [s.consequent]
  WHERE s.support / x.support >= 0.6
)
SELECT antecedent, consequent, support, confidence, lift FROM rules
