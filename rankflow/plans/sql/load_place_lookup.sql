-- Oracle for load_place_lookup.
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
)
SELECT row_number() OVER () AS row_no, place_id, country, locality, neighbourhood FROM resolved
