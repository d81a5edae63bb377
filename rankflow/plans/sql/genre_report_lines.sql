-- Oracle for genre_report_lines.
WITH genres AS (
  SELECT movie_id, unnest(CASE WHEN g = '' THEN []::VARCHAR[] ELSE string_split(g, '|') END) AS genre
  FROM (SELECT movie_id, regexp_replace(genres, '\|+$', '') AS g FROM movies WHERE genres IS NOT NULL)
), r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL),
gr AS (SELECT r.*, genres.genre FROM r JOIN genres USING (movie_id)),
overall AS (SELECT user_id, count(*) AS rating_count, avg(rating) AS overall_avg FROM r GROUP BY user_id), q3 AS (
SELECT genre, CAST(rank AS INTEGER) AS rank, user_id, rating_count, genre_avg, overall_avg FROM (
  SELECT s.*, o.overall_avg, row_number() OVER (PARTITION BY genre ORDER BY s.rating_count DESC, s.user_id) AS rank
  FROM (SELECT genre, user_id, count(*) AS rating_count, avg(rating) AS genre_avg FROM gr GROUP BY genre, user_id) s
  JOIN overall o USING (user_id)
) WHERE rank <= 5
)
SELECT '(' || genre || ',[' || string_agg('(' || CAST(user_id AS VARCHAR) || ':' || CAST(rating_count AS VARCHAR) || chr(9)
       || CAST(genre_avg AS VARCHAR) || chr(9) || CAST(overall_avg AS VARCHAR) || ')', ', ' ORDER BY rank) || '])' AS value
FROM q3 GROUP BY genre
