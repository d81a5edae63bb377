-- Oracle for load_movies.
SELECT movie_id, title,
       CASE WHEN g IS NULL OR g = '' THEN []::VARCHAR[] ELSE string_split(g, '|') END AS genre_list
FROM (SELECT movie_id, title, regexp_replace(genres, '\|+$', '') AS g FROM movies)
