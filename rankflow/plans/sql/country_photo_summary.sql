-- Oracle for country_photo_summary.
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
)
SELECT country, count(DISTINCT photo_id) AS photo_count,
       count(DISTINCT CASE WHEN owner <> '' THEN owner END) AS owner_count,
       count(DISTINCT locality) AS locality_count,
       count(DISTINCT CASE WHEN neighbourhood IS NOT NULL THEN locality || chr(0) || neighbourhood END) AS neighbourhood_count
FROM located GROUP BY country
