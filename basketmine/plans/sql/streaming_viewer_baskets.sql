-- Male viewers' baskets (the stream's final table).
WITH m AS (
  SELECT DISTINCT user_id AS basket_id, movie_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
)
SELECT basket_id, list_sort(list(item)) AS items, CAST(count(*) AS INTEGER) AS width
FROM m GROUP BY basket_id
