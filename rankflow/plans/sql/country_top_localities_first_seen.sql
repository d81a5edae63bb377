-- Oracle for country_top_localities_first_seen.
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
), owners AS (
  SELECT * FROM located WHERE owner IS NOT NULL AND owner <> ''
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY country, locality ORDER BY photo_id, owner, place_id) AS k
  FROM owners
), firsts AS (SELECT * FROM ordered WHERE k = 1),
scored AS (
  SELECT country, locality,
         CAST(sum(f) OVER (PARTITION BY country ORDER BY photo_id, owner, place_id, locality
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS user_count
  FROM (SELECT *, CASE WHEN row_number() OVER (PARTITION BY country, owner
                       ORDER BY photo_id, owner, place_id, locality) = 1 THEN 1 ELSE 0 END AS f FROM firsts)
), nb_ordered AS (
  SELECT *, row_number() OVER (PARTITION BY country, locality ORDER BY photo_id, owner, place_id, neighbourhood) AS k
  FROM owners WHERE neighbourhood IS NOT NULL
), nb_firsts AS (SELECT * FROM nb_ordered WHERE k = 1),
nb_scored AS (
  SELECT country, locality, neighbourhood,
         CAST(sum(f) OVER (PARTITION BY country ORDER BY photo_id, owner, place_id, neighbourhood, locality
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS neighbourhood_user_count
  FROM (SELECT *, CASE WHEN row_number() OVER (PARTITION BY country, owner
                       ORDER BY photo_id, owner, place_id, neighbourhood, locality) = 1 THEN 1 ELSE 0 END AS f
        FROM nb_firsts)
), top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY user_count DESC, locality) AS rank FROM scored
  ) WHERE rank <= 10
)
SELECT top.country, CAST(top.rank AS INTEGER) AS rank, top.locality, top.user_count,
       nb.neighbourhood, nb.neighbourhood_user_count
FROM top LEFT JOIN nb_scored nb USING (country, locality)
