-- Oracle for rating_quality_report.
WITH numbered AS (
  SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at) AS copy FROM ratings r
), latest AS (
  SELECT user_id, movie_id, max(rated_at) AS t FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2
), latest2 AS (
  SELECT r.user_id, r.movie_id, l.t, max(r.rating) AS best FROM ratings r JOIN latest l
    ON r.user_id = l.user_id AND r.movie_id = l.movie_id AND r.rated_at = l.t WHERE r.rating IS NOT NULL GROUP BY 1, 2, 3
)
SELECT CASE WHEN n.rating IS NULL THEN 'null_rating'
            WHEN n.copy > 1 THEN 'repeat'
            WHEN n.rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'off_scale'
            WHEN n.movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
            WHEN NOT (n.rated_at = l.t AND n.rating = l.best) THEN 're_rating'
            ELSE 'ok' END AS reason, count(*) AS row_count
FROM numbered n LEFT JOIN latest2 l ON n.user_id = l.user_id AND n.movie_id = l.movie_id GROUP BY 1
