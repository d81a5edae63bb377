-- Oracle for place_quality_report.
WITH p AS (SELECT *, row_number() OVER () AS row_no FROM places),
seg AS (SELECT *, string_split(regexp_replace(place_url, '/+$', ''), '/') AS s FROM p),
h AS (
  SELECT place_id, row_no, place_type, place_url, s[2] AS country,
         CASE WHEN place_type = '22' THEN s[-2] ELSE s[-1] END AS locality,
         CASE WHEN place_type = '22' THEN s[-1] END AS neighbourhood FROM seg
), staged AS (
  SELECT *, CASE WHEN place_type IS NULL OR place_url IS NULL THEN 'incomplete'
                 WHEN place_type NOT IN ('7', '22') THEN 'other_type'
                 WHEN country IS NULL OR country = '' OR locality IS NULL OR locality = ''
                      OR (place_type = '22' AND (neighbourhood IS NULL OR neighbourhood = '')) THEN 'bad_url'
                 ELSE 'resolved' END AS stage FROM h
), last AS (SELECT place_id, max(row_no) AS last FROM staged WHERE stage = 'resolved' GROUP BY place_id)
SELECT CASE WHEN stage = 'resolved' AND last > row_no THEN 'superseded' ELSE stage END AS reason, count(*) AS row_count
FROM staged LEFT JOIN last USING (place_id) GROUP BY 1
