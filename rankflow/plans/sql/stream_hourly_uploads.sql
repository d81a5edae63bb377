-- Oracle for stream_hourly_uploads.
WITH p AS (SELECT *, row_number() OVER () AS row_no FROM places),
seg AS (
  SELECT place_id, place_type, row_no, string_split(regexp_replace(place_url, '/+$', ''), '/') AS s
  FROM p WHERE place_type IN ('7', '22') AND place_url IS NOT NULL
), loc AS (
  SELECT place_id, row_no, CASE WHEN place_type = '7' THEN s[-1] ELSE s[-2] END AS locality FROM seg
), lookup AS (
  SELECT place_id, arg_max(locality, row_no) AS locality
  FROM loc WHERE locality IS NOT NULL AND locality <> '' GROUP BY place_id
)
SELECT l.locality, time_bucket(INTERVAL 1 HOUR, ph.date_uploaded) AS window_start, count(*) AS photo_rows
FROM photos ph JOIN lookup l USING (place_id)
WHERE ph.place_id IS NOT NULL AND ph.date_uploaded IS NOT NULL GROUP BY 1, 2
