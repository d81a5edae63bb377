-- Oracle for load_profile.
SELECT DISTINCT movie_id, rating FROM profile_ratings
