-- Oracle for photo_quality_report.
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
), numbered AS (
  SELECT ph.*, row_number() OVER (PARTITION BY photo_id, owner, tags, date_taken, place_id, accuracy, date_uploaded) AS copy
  FROM photos ph
), tagok AS (
  SELECT n.*, (SELECT count(*) FROM unnest(CASE WHEN regexp_replace(tags, ' +$', '') IN ('') OR tags IS NULL THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(tags, ' +$', ''), ' ') END) AS u(t)
               WHERE NOT regexp_matches(t, '[^\x00-\x7F]')) > 0 AS has_tag
  FROM numbered n
)
SELECT CASE WHEN place_id IS NULL THEN 'incomplete'
            WHEN copy > 1 THEN 'repeat'
            WHEN place_id NOT IN (SELECT place_id FROM hier) THEN 'unknown_place'
            WHEN owner IS NULL OR owner = '' THEN 'empty_owner'
            WHEN NOT has_tag THEN 'no_ascii_tag'
            ELSE 'ok' END AS reason, count(*) AS row_count
FROM tagok GROUP BY 1
