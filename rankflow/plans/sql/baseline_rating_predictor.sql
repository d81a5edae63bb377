-- Oracle for baseline_rating_predictor.
WITH r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL),
g AS (SELECT avg(rating) AS mu FROM r),
bi AS (SELECT movie_id, sum(rating - (SELECT mu FROM g)) / (25 + count(*)) AS b FROM r GROUP BY movie_id),
bu AS (
  SELECT r.user_id, sum(r.rating - (SELECT mu FROM g) - bi.b) / (10 + count(*)) AS b
  FROM r JOIN bi USING (movie_id) GROUP BY r.user_id
)
SELECT 'global' AS kind, CAST(0 AS BIGINT) AS id, mu AS bias FROM g
UNION ALL SELECT 'movie', movie_id, b FROM bi
UNION ALL SELECT 'user', user_id, b FROM bu
