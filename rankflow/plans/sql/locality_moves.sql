-- Oracle for locality_moves.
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
  SELECT ph.*, hier.country, hier.locality FROM (SELECT *, row_number() OVER () AS n FROM photos) ph
  JOIN hier USING (place_id)
  WHERE ph.owner <> '' AND ph.photo_id <> '' AND ph.date_taken <> TIMESTAMP '1970-01-01'
), firsts AS (
  SELECT * FROM located QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY n) = 1
), steps AS (
  SELECT owner, country, locality, lead(country) OVER w AS to_country, lead(locality) OVER w AS to_locality
  FROM firsts WINDOW w AS (PARTITION BY owner ORDER BY date_taken, photo_id)
)
SELECT country AS from_country, locality AS from_locality, to_country, to_locality, count(*) AS moves,
       count(DISTINCT owner) AS owners
FROM steps WHERE to_locality IS NOT NULL AND (country <> to_country OR locality <> to_locality)
GROUP BY ALL
