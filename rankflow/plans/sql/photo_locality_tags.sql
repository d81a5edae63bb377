-- One row per ASCII tag occurrence of each photo whose place resolves to a locality (last row per id wins).
WITH p AS (SELECT *, row_number() OVER () AS row_no FROM places),
seg AS (
  SELECT place_id, place_type, row_no, string_split(regexp_replace(place_url, '/+$', ''), '/') AS s
  FROM p WHERE place_type IN ('7', '22') AND place_url IS NOT NULL
), loc AS (
  SELECT place_id, row_no, CASE WHEN place_type = '7' THEN s[-1] ELSE s[-2] END AS locality FROM seg
), lookup AS (
  SELECT place_id, arg_max(locality, row_no) AS locality
  FROM loc WHERE locality IS NOT NULL AND locality <> '' GROUP BY place_id
), ph AS (
  SELECT photo_id, place_id, regexp_replace(tags, ' +$', '') AS t FROM photos WHERE place_id IS NOT NULL
), tags AS (
  SELECT l.locality, unnest(string_split(ph.t, ' ')) AS tag, ph.photo_id
  FROM ph JOIN lookup l USING (place_id) WHERE ph.t IS NOT NULL AND ph.t <> ''
)
SELECT locality, tag, photo_id FROM tags WHERE NOT regexp_matches(tag, '[^\x00-\x7F]')
