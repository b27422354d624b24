WITH m AS (
  SELECT DISTINCT user_id, movie_id FROM ratings
  WHERE movie_id IS NOT NULL AND user_id IN (SELECT user_id FROM viewers WHERE gender = 'M')
), held AS (
  SELECT movie_id, count(*) AS n FROM m GROUP BY movie_id
), pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common
  FROM m a JOIN m b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY ALL
), scored AS (
  SELECT p.*, common / (a.n + b.n - common) AS similarity
  FROM pairs p JOIN held a ON a.movie_id = p.movie_id JOIN held b ON b.movie_id = p.similar_id
)
SELECT movie_id, CAST(row_number() OVER w AS INT) AS rank, similar_id, common, similarity
FROM scored
WINDOW w AS (PARTITION BY movie_id ORDER BY similarity DESC, similar_id)
QUALIFY rank <= 10
