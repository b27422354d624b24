-- Valid delivered viewer lines, parsed.
WITH split_viewer_lines AS (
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
)
SELECT line_id, delivered_at, user_id, gender, age, occupation, zip FROM parsed_v WHERE reason IS NULL
