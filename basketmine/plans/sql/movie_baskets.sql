-- Each film's distinct female raters, ascending, with the count.
WITH m AS (
  SELECT DISTINCT movie_id AS basket_id, user_id AS item
  FROM ratings
  WHERE movie_id IS NOT NULL
    AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'F')
)
SELECT basket_id, list_sort(list(item)) AS items, CAST(count(*) AS INTEGER) AS width
FROM m GROUP BY basket_id
