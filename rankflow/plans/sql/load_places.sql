-- Oracle for load_places.
WITH p AS (SELECT *, row_number() OVER () AS row_no FROM places)
SELECT row_no, place_id, place_type, place_url FROM p WHERE place_type IS NOT NULL AND place_url IS NOT NULL
