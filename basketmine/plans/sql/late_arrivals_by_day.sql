-- Per UTC arrival day: rows, and rows received more than 2 days after rating.
SELECT CAST(received_at AS DATE) AS day, count(*) AS "rows",
  count(*) FILTER (WHERE received_at > rated_at + INTERVAL 2 DAY) AS late_rows
FROM ratings GROUP BY CAST(received_at AS DATE)
