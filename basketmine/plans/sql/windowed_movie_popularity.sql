-- Per UTC rating day and film, ratings not received more than 2 days late.
SELECT CAST(rated_at AS DATE) AS day, movie_id, count(*) AS ratings
FROM ratings
WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL AND NOT (received_at > rated_at + INTERVAL 2 DAY)
GROUP BY CAST(rated_at AS DATE), movie_id
