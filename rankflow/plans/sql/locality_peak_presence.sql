-- Every arrival is a moment at which the most owners could be present: all who came by then and left no earlier are counted.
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
), stays AS (
  SELECT country, locality, owner, CAST(date_taken AS DATE) AS day, min(date_taken) AS first, max(date_taken) AS last
  FROM firsts GROUP BY ALL
), present AS (
  SELECT a.country, a.locality, a.first AS moment, count(DISTINCT b.owner) AS owners
  FROM (SELECT DISTINCT country, locality, day, first FROM stays) a
  JOIN stays b ON a.country = b.country AND a.locality = b.locality AND a.day = b.day AND b.first <= a.first AND b.last >= a.first
  GROUP BY ALL
)
SELECT country, locality, owners AS peak_owners, moment AS peak_at FROM present
QUALIFY row_number() OVER (PARTITION BY country, locality ORDER BY owners DESC, moment) = 1
