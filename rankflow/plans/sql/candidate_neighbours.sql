-- Oracle for candidate_neighbours.
WITH r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL),
means AS (
  SELECT user_id, sum(abs(rating)) / nullif(count(*) FILTER (WHERE rating <> 0), 0) AS m FROM r GROUP BY user_id
), d AS (SELECT r.user_id, r.movie_id, r.rating - means.m AS d FROM r JOIN means USING (user_id) WHERE means.m IS NOT NULL),
profile AS (SELECT DISTINCT movie_id, rating FROM profile_ratings),
pm AS (SELECT DISTINCT movie_id FROM profile),
cand AS (SELECT * FROM d WHERE movie_id NOT IN (SELECT movie_id FROM pm)),
prof AS (SELECT * FROM d WHERE movie_id IN (SELECT movie_id FROM pm)),
sums AS (
  SELECT c.movie_id, p.movie_id AS profile_movie_id, sum(c.d * p.d) AS xy, sum(c.d * c.d) AS xx,
         sum(p.d * p.d) AS yy, count(*) AS co_raters
  FROM cand c JOIN prof p USING (user_id) GROUP BY c.movie_id, p.movie_id
), sims AS (
  SELECT s.movie_id, s.profile_movie_id, pr.rating AS profile_rating, s.co_raters,
         CASE WHEN xx <> 0 AND yy <> 0 THEN xy / (sqrt(xx) * sqrt(yy)) END AS similarity
  FROM sums s JOIN profile pr ON pr.movie_id = s.profile_movie_id
), nb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY (similarity IS NULL) DESC,
              round(similarity, 9) DESC, profile_movie_id, profile_rating) AS neighbour_rank
    FROM sims 
  ) WHERE neighbour_rank <= 10
), scores AS (
  SELECT movie_id, sum(similarity * profile_rating) / sum(abs(similarity)) AS score FROM nb GROUP BY movie_id
  HAVING count(*) FILTER (WHERE similarity IS NULL) = 0 AND sum(abs(similarity)) <> 0
)
SELECT movie_id, CAST(neighbour_rank AS INTEGER) AS neighbour_rank, profile_movie_id, profile_rating, similarity FROM nb
