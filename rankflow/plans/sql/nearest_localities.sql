-- The distances of all pairs of localities.
WITH p AS (SELECT *, row_number() OVER () AS row_no FROM places),
seg AS (
  SELECT place_id, place_type, row_no, latitude, longitude, string_split(regexp_replace(place_url, '/+$', ''), '/') AS s
  FROM p WHERE place_type IN ('7', '22') AND place_url IS NOT NULL
), h AS (
  SELECT place_id, place_type, row_no, latitude, longitude, s[2] AS country,
         CASE WHEN place_type = '7' THEN s[-1] ELSE s[-2] END AS locality,
         CASE WHEN place_type = '22' THEN s[-1] END AS neighbourhood
  FROM seg
), resolved AS (
  SELECT * FROM h
  WHERE country IS NOT NULL AND country <> '' AND locality IS NOT NULL AND locality <> ''
    AND (place_type = '7' OR (neighbourhood IS NOT NULL AND neighbourhood <> ''))
), lasts AS (
  SELECT * FROM resolved QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY row_no DESC) = 1
), positions AS (
  SELECT country, locality, latitude, longitude FROM lasts
  WHERE place_type = '7' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY country, locality ORDER BY row_no DESC) = 1
), pairs AS (
  SELECT a.country, a.locality, b.country AS near_country, b.locality AS near_locality,
         2 * 6371.0088 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS distance_km
  FROM positions a JOIN positions b ON a.country <> b.country OR a.locality <> b.locality
)
SELECT country, locality,
       (row_number() OVER (PARTITION BY country, locality ORDER BY round(distance_km, 6), near_country, near_locality))::INT AS rank,
       near_country, near_locality, distance_km
FROM pairs QUALIFY rank <= 10
