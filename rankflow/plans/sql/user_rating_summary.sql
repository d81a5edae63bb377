-- Oracle for user_rating_summary.
SELECT user_id, sum(abs(rating)) AS l1_norm, count(*) FILTER (WHERE rating <> 0) AS nonzero_count,
       sum(abs(rating)) / nullif(count(*) FILTER (WHERE rating <> 0), 0) AS user_mean
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
