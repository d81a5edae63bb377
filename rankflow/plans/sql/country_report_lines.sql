-- Oracle for country_report_lines.
WITH p AS (SELECT *, row_number() OVER () AS row_no FROM places),
seg AS (
  SELECT place_id, place_type, row_no, string_split(regexp_replace(place_url, '/+$', ''), '/') AS s
  FROM p WHERE place_type IN ('7', '22') AND place_url IS NOT NULL
), h AS (
  SELECT place_id, place_type, row_no, s[2] AS country,
         CASE WHEN place_type = '7' THEN s[-1] ELSE s[-2] END AS locality,
         CASE WHEN place_type = '22' THEN s[-1] END AS neighbourhood
  FROM seg
), resolved AS (
  SELECT * FROM h
  WHERE country IS NOT NULL AND country <> '' AND locality IS NOT NULL AND locality <> ''
    AND (place_type = '7' OR (neighbourhood IS NOT NULL AND neighbourhood <> ''))
), hier AS (
  SELECT place_id, arg_max(country, row_no) AS country, arg_max(locality, row_no) AS locality,
         arg_max(struct_pack(n := neighbourhood), row_no).n AS neighbourhood
  FROM resolved GROUP BY place_id
), located AS (
  SELECT ph.photo_id, ph.owner, ph.tags, ph.place_id, hier.country, hier.locality, hier.neighbourhood
  FROM photos ph JOIN hier USING (place_id) WHERE ph.place_id IS NOT NULL
), owners AS (
  SELECT * FROM located WHERE owner IS NOT NULL AND owner <> ''
), lc AS (
  SELECT country, locality, count(DISTINCT owner) AS user_count FROM owners GROUP BY country, locality
), nb AS (
  SELECT country, locality, neighbourhood, neighbourhood_user_count FROM (
    SELECT *, row_number() OVER (PARTITION BY country, locality
                                 ORDER BY neighbourhood_user_count DESC, neighbourhood) AS r
    FROM (SELECT country, locality, neighbourhood, count(DISTINCT owner) AS neighbourhood_user_count
          FROM owners WHERE neighbourhood IS NOT NULL GROUP BY country, locality, neighbourhood)
  ) WHERE r = 1
), top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY user_count DESC, locality) AS rank FROM lc
  ) WHERE rank <= 10
), q2 AS (
SELECT top.country, CAST(top.rank AS INTEGER) AS rank, top.locality, top.user_count,
       nb.neighbourhood, nb.neighbourhood_user_count
FROM top LEFT JOIN nb USING (country, locality)
)
SELECT country || chr(9) || string_agg('{' || locality || ':' || CAST(user_count AS VARCHAR) || ',' ||
       coalesce(neighbourhood || ':' || CAST(neighbourhood_user_count AS VARCHAR), 'null') || '}' || chr(9), ''
       ORDER BY rank) AS value
FROM q2 GROUP BY country
