-- The 100 film pairs most often rated together by male viewers.
WITH m AS (
  SELECT DISTINCT user_id AS basket_id, movie_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
),
pairs AS (
  SELECT a.item AS first, b.item AS second, count(*) AS support
  FROM m a JOIN m b ON a.basket_id = b.basket_id AND a.item < b.item
  GROUP BY a.item, b.item
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY support DESC, first, second) AS INTEGER) AS rank, first, second, support
  FROM pairs
) WHERE rank <= 100
