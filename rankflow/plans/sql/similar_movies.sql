-- Oracle for similar_movies (min_co_raters = 1).
WITH r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL),
means AS (
  SELECT user_id, sum(abs(rating)) / nullif(count(*) FILTER (WHERE rating <> 0), 0) AS m FROM r GROUP BY user_id
), d AS (SELECT r.user_id, r.movie_id, r.rating - means.m AS d FROM r JOIN means USING (user_id) WHERE means.m IS NOT NULL),
sums AS (
  SELECT x.movie_id, y.movie_id AS other_movie_id, sum(x.d * y.d) AS xy, sum(x.d * x.d) AS xx, sum(y.d * y.d) AS yy,
         count(DISTINCT x.user_id) AS co_raters
  FROM d x JOIN d y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY 1, 2
), sims AS (
  SELECT movie_id, other_movie_id, xy / (sqrt(xx) * sqrt(yy)) AS similarity, co_raters FROM sums WHERE xx <> 0 AND yy <> 0
)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_movie_id, similarity, co_raters FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_movie_id) AS rank FROM sims
) WHERE rank <= 10
