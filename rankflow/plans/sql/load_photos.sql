-- Oracle for load_photos.
SELECT photo_id, owner, tags, place_id FROM photos WHERE place_id IS NOT NULL
