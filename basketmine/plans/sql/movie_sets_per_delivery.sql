-- Per UTC delivery day, first case over tables plus valid lines delivered by then.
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
days AS (
  SELECT DISTINCT CAST(delivered_at AS DATE) AS day FROM viewer_lines
  UNION SELECT DISTINCT CAST(delivered_at AS DATE) FROM rating_lines
),
known_r AS (
  SELECT user_id, movie_id, DATE '1900-01-01' AS known_on FROM ratings WHERE movie_id IS NOT NULL
  UNION ALL
  SELECT user_id, movie_id, CAST(delivered_at AS DATE) FROM parsed_r WHERE reason IS NULL
),
known_v AS (
  SELECT user_id, DATE '1900-01-01' AS known_on FROM viewers WHERE gender = 'M'
  UNION ALL
  SELECT user_id, CAST(delivered_at AS DATE) FROM parsed_v WHERE reason IS NULL AND gender = 'M'
),
m AS (
  SELECT DISTINCT d.day, r.user_id AS basket_id, r.movie_id AS item
  FROM known_r r JOIN known_v v ON v.user_id = r.user_id
  JOIN days d ON r.known_on <= d.day AND v.known_on <= d.day
),
thr AS (SELECT day, CAST(ceil(0.3 * count(DISTINCT basket_id)) AS BIGINT) AS s FROM m GROUP BY day),
occ AS (
  SELECT x.day, x.basket_id, x.items, x.last_item, x.support FROM (
    SELECT day, basket_id, [item] AS items, item AS last_item,
           count(*) OVER (PARTITION BY day, item) AS support
    FROM m
  ) x JOIN thr t ON t.day = x.day WHERE x.support >= t.s
  UNION ALL
  SELECT x.day, x.basket_id, x.items, x.last_item, x.support FROM (
    SELECT o.day, o.basket_id, list_append(o.items, n.item) AS items, n.item AS last_item,
           count(*) OVER (PARTITION BY o.day, o.items, n.item) AS support
    FROM occ o JOIN m n ON n.day = o.day AND n.basket_id = o.basket_id AND n.item > o.last_item
  ) x JOIN thr t ON t.day = x.day WHERE x.support >= t.s
),
fs AS (SELECT DISTINCT day, items AS itemset, CAST(len(items) AS INTEGER) AS k, support FROM occ)
SELECT day, itemset, k, support FROM fs
