-- Oracle for locality_report_lines.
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
), exploded AS (
  SELECT l.locality, unnest(string_split(ph.t, ' ')) AS tag, ph.photo_id
  FROM ph JOIN lookup l USING (place_id) WHERE ph.t IS NOT NULL AND ph.t <> ''
), tagged AS (
  SELECT locality, tag, photo_id FROM exploded WHERE NOT regexp_matches(tag, '[^\x00-\x7F]')
), kept AS (SELECT * FROM tagged WHERE photo_id <> ''),
top AS (
  SELECT locality, photo_count FROM (
    SELECT locality, photo_count, row_number() OVER (ORDER BY photo_count DESC, locality) AS r
    FROM (SELECT locality, count(DISTINCT photo_id) AS photo_count FROM kept GROUP BY locality)
  ) WHERE r <= 50
), tc AS (
  SELECT locality, tag, count(*) AS tag_count FROM kept WHERE locality IN (SELECT locality FROM top)
  GROUP BY locality, tag
), ranked AS (
  SELECT locality, tag, tag_count,
         row_number() OVER (PARTITION BY locality ORDER BY tag_count DESC, tag) AS tag_rank FROM tc
), q1 AS (
SELECT r.locality, t.photo_count, CAST(r.tag_rank AS INTEGER) AS tag_rank, r.tag, r.tag_count
FROM ranked r JOIN top t USING (locality) WHERE r.tag_rank <= 10
)
SELECT locality || chr(9) || CAST(photo_count AS VARCHAR) || chr(9) ||
       string_agg(tag || ':' || CAST(tag_count AS VARCHAR), chr(9) ORDER BY tag_rank) AS value
FROM q1 GROUP BY locality, photo_count
