-- Every rating against all strictly earlier ones of its movie.
WITH r AS (SELECT * FROM ratings WHERE isfinite(rating)),
past AS (
  SELECT movie_id, rated_at, count(*) AS n, sum(rating) AS total FROM r GROUP BY ALL
), seen AS (
  SELECT a.movie_id, a.rated_at, sum(b.n) AS n, sum(b.total) AS total
  FROM past a JOIN past b ON a.movie_id = b.movie_id AND b.rated_at < a.rated_at GROUP BY ALL
)
SELECT user_id, movie_id, rating, rated_at, coalesce(n, 0)::BIGINT AS past_ratings, total / n AS past_avg
FROM r LEFT JOIN seen USING (movie_id, rated_at)
