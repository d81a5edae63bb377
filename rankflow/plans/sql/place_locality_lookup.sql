-- place_id -> locality for every place row of type 7 or 22 whose locality is non-empty.
WITH seg AS (
  SELECT place_id, place_type, string_split(regexp_replace(place_url, '/+$', ''), '/') AS s
  FROM places WHERE place_type IN ('7', '22') AND place_url IS NOT NULL
), loc AS (
  SELECT place_id, CASE WHEN place_type = '7' THEN s[-1] ELSE s[-2] END AS locality FROM seg
)
SELECT place_id, locality FROM loc WHERE locality IS NOT NULL AND locality <> ''
