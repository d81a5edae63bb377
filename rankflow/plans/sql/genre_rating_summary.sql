-- Oracle for genre_rating_summary.
WITH genres AS (
  SELECT movie_id, unnest(CASE WHEN g = '' THEN []::VARCHAR[] ELSE string_split(g, '|') END) AS genre
  FROM (SELECT movie_id, regexp_replace(genres, '\|+$', '') AS g FROM movies WHERE genres IS NOT NULL)
), r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL),
gr AS (SELECT r.*, genres.genre FROM r JOIN genres USING (movie_id)),
overall AS (SELECT user_id, count(*) AS rating_count, avg(rating) AS overall_avg FROM r GROUP BY user_id)
SELECT genre, count(*) AS rating_count, count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count,
       avg(rating) AS avg_rating FROM gr GROUP BY genre
