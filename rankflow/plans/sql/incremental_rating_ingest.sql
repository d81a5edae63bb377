-- Oracle for incremental_rating_ingest.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM rating_lines
), f AS (
  SELECT file_name, line_no, t,
         CASE WHEN regexp_replace(t, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(t, ',+$', ''), ',') END AS s
  FROM l
), v AS (
  SELECT file_name, line_no, t, len(s) AS n, trim(s[1], ' ') AS a, trim(s[2], ' ') AS b,
         trim(s[3], ' ') AS c, trim(s[4], ' ') AS e FROM f
)
SELECT file_name, line_no, TRY_CAST(a AS BIGINT) AS user_id, TRY_CAST(b AS BIGINT) AS movie_id,
       CAST(c AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(coalesce(e, ''), '-?[0-9]+') THEN to_timestamp(TRY_CAST(e AS BIGINT)) END AS rated_at
FROM v
WHERE trim(t, ' ') <> '' AND coalesce(a, '') <> 'userId' AND n >= 3
  AND regexp_full_match(a, '-?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
  AND regexp_full_match(b, '-?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL
  AND regexp_full_match(c, '-?[0-9]+(\.[0-9]+)?')
