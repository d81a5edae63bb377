-- Oracle for stream_photo_dedup.
SELECT photo_id, owner, tags, date_taken, place_id, accuracy, date_uploaded FROM (
  SELECT *, row_number() OVER (PARTITION BY photo_id ORDER BY n) AS k
  FROM (SELECT *, row_number() OVER () AS n FROM photos)
) WHERE k = 1
