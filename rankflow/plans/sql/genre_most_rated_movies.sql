-- Oracle for genre_most_rated_movies.
WITH genres AS (
  SELECT movie_id, unnest(CASE WHEN g = '' THEN []::VARCHAR[] ELSE string_split(g, '|') END) AS genre
  FROM (SELECT movie_id, regexp_replace(genres, '\|+$', '') AS g FROM movies WHERE genres IS NOT NULL)
), r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL),
gr AS (SELECT r.*, genres.genre FROM r JOIN genres USING (movie_id)),
overall AS (SELECT user_id, count(*) AS rating_count, avg(rating) AS overall_avg FROM r GROUP BY user_id), ms AS (
  SELECT movie_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM r GROUP BY movie_id
)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, rating_count, avg_rating FROM (
  SELECT g.genre, g.movie_id, m.title, ms.rating_count, ms.avg_rating,
         row_number() OVER (PARTITION BY g.genre ORDER BY ms.rating_count DESC, g.movie_id) AS rank
  FROM (SELECT DISTINCT movie_id, genre FROM genres) g JOIN ms USING (movie_id) JOIN movies m USING (movie_id)
) WHERE rank <= 10
