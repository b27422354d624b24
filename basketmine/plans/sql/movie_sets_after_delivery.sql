-- First case over the tables plus valid delivered lines.
WITH RECURSIVE
split_rating_lines AS (
  SELECT line_id, delivered_at, line,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, '::') AS f
  FROM rating_lines
),
parsed_r AS (
  SELECT line_id, delivered_at, CASE WHEN regexp_full_match(trim(f[1], ' ' || chr(9)), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) END AS user_id, CASE WHEN regexp_full_match(trim(f[2], ' ' || chr(9)), '-?[0-9]+') THEN TRY_CAST(trim(f[2], ' ' || chr(9)) AS BIGINT) END AS movie_id,
         CASE WHEN regexp_full_match(trim(f[3], ' ' || chr(9)), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ' || chr(9)) AS INTEGER) END AS rating,
         CASE WHEN regexp_full_match(trim(f[4], ' ' || chr(9)), '-?[0-9]+')
           AND TRY_CAST(trim(f[4], ' ' || chr(9)) AS BIGINT) BETWEEN -2208988800 AND 4133980799
      THEN make_timestamp(TRY_CAST(trim(f[4], ' ' || chr(9)) AS BIGINT) * 1000000) END AS rated_at,
         CASE WHEN len(f) < 2 THEN 'too_few_fields'
              WHEN CASE WHEN regexp_full_match(trim(f[1], ' ' || chr(9)), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) END IS NULL THEN 'bad_user_id'
              WHEN CASE WHEN regexp_full_match(trim(f[2], ' ' || chr(9)), '-?[0-9]+') THEN TRY_CAST(trim(f[2], ' ' || chr(9)) AS BIGINT) END IS NULL THEN 'bad_movie_id' END AS reason,
         line
  FROM split_rating_lines
),
split_viewer_lines AS (
  SELECT line_id, delivered_at, line,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, '::') AS f
  FROM viewer_lines
),
parsed_v AS (
  SELECT line_id, delivered_at, CASE WHEN regexp_full_match(trim(f[1], ' ' || chr(9)), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) END AS user_id, f[2] AS gender,
         CASE WHEN regexp_full_match(trim(f[3], ' ' || chr(9)), '-?[0-9]+') THEN TRY_CAST(trim(f[3], ' ' || chr(9)) AS INTEGER) END AS age, CASE WHEN regexp_full_match(trim(f[4], ' ' || chr(9)), '-?[0-9]+') THEN TRY_CAST(trim(f[4], ' ' || chr(9)) AS INTEGER) END AS occupation, trim(f[5], ' ' || chr(9)) AS zip,
         CASE WHEN len(f) < 2 THEN 'too_few_fields'
              WHEN CASE WHEN regexp_full_match(trim(f[1], ' ' || chr(9)), '-?[0-9]+') THEN TRY_CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) END IS NULL THEN 'bad_user_id' END AS reason,
         line
  FROM split_viewer_lines
),
m AS (
  SELECT DISTINCT user_id AS basket_id, movie_id AS item FROM (
    SELECT user_id, movie_id FROM ratings
    UNION ALL SELECT user_id, movie_id FROM parsed_r WHERE reason IS NULL
  )
  WHERE movie_id IS NOT NULL
    AND user_id IN (
      SELECT user_id FROM viewers WHERE gender = 'M'
      UNION SELECT user_id FROM parsed_v WHERE reason IS NULL AND gender = 'M'
    )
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
SELECT itemset, k, support FROM fs
