-- Valid delivered rating lines, parsed.
WITH split_rating_lines AS (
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
)
SELECT line_id, delivered_at, user_id, movie_id, rating, rated_at FROM parsed_r WHERE reason IS NULL
