"""Catalogue of runnable jobs by name, used by the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rankflow.plans import approx, countries, genres, ingest, localities, models, quality, recommend, reports, tags, text_inputs
from rankflow.streaming import photos as photo_streams
from rankflow.streaming import ratings as rating_streams
from rankflow.streaming import reexports

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Localities and tags
    "place_locality_lookup": localities.place_locality_lookup,
    "photo_locality_tags": localities.photo_locality_tags,
    "locality_photo_counts": localities.locality_photo_counts,
    "top_localities": localities.top_localities,
    "locality_tag_counts": localities.locality_tag_counts,
    "top_tags_per_locality": localities.top_tags_per_locality,
    "top_localities_with_tags": localities.top_localities_with_tags,
    "locality_distinctive_tags": localities.locality_distinctive_tags,
    # Countries, localities and owners
    "place_hierarchy_lookup": countries.place_hierarchy_lookup,
    "photo_owner_places": countries.photo_owner_places,
    "locality_user_counts": countries.locality_user_counts,
    "neighbourhood_user_counts": countries.neighbourhood_user_counts,
    "top_neighbourhood_per_locality": countries.top_neighbourhood_per_locality,
    "country_top_localities": countries.country_top_localities,
    "country_top_localities_first_seen": countries.country_top_localities_first_seen,
    "running_distinct_owners": countries.running_distinct_owners,
    "country_top_tags": countries.country_top_tags,
    "locality_top_owners": countries.locality_top_owners,
    "country_photo_summary": countries.country_photo_summary,
    "locality_namesakes": countries.locality_namesakes,
    "unresolved_photo_places": countries.unresolved_photo_places,
    "nearest_localities": countries.nearest_localities,
    # Travel
    "locality_moves": countries.locality_moves,
    "photographer_trips": countries.photographer_trips,
    "locality_peak_presence": countries.locality_peak_presence,
    "locality_importance": countries.locality_importance,
    # Tags
    "tag_cores": tags.tag_cores,
    "tag_bursts": tags.tag_bursts,
    # Genres, raters and movies
    "movie_genres": genres.movie_genres,
    "user_average_rating": genres.user_average_rating,
    "user_rating_summary": genres.user_rating_summary,
    "genre_user_stats": genres.genre_user_stats,
    "genre_top_users": genres.genre_top_users,
    "genre_rating_summary": genres.genre_rating_summary,
    "movie_rating_stats": genres.movie_rating_stats,
    "genre_most_rated_movies": genres.genre_most_rated_movies,
    "top_raters_overall": genres.top_raters_overall,
    "rating_against_past": genres.rating_against_past,
    "weighted_rating_sample": genres.weighted_rating_sample,
    # Recommendations
    "profile_item_similarity": recommend.profile_item_similarity,
    "candidate_neighbours": recommend.candidate_neighbours,
    "candidate_scores": recommend.candidate_scores,
    "recommend_top_movies": recommend.recommend_top_movies,
    "recommend_top_movies_skip_undefined": recommend.recommend_top_movies_skip_undefined,
    "similar_movies": recommend.similar_movies,
    "recommend_for_all_users": recommend.recommend_for_all_users,
    "recommender_holdout_error": recommend.recommender_holdout_error,
    # Reports and read-back
    "locality_report_lines": reports.locality_report_lines,
    "country_report_lines": reports.country_report_lines,
    "genre_report_lines": reports.genre_report_lines,
    "recommendation_report_lines": reports.recommendation_report_lines,
    "locality_report_reload": reports.locality_report_reload,
    "load_place_lookup": reports.load_place_lookup,
    # Ingestion and validation
    "load_places": ingest.load_places,
    "load_photos": ingest.load_photos,
    "load_movies": ingest.load_movies,
    "load_profile": ingest.load_profile,
    "load_rating_lines": ingest.load_rating_lines,
    "ratings_upsert": ingest.ratings_upsert,
    "incremental_rating_ingest": rating_streams.incremental_rating_ingest,
    "place_quality_report": quality.place_quality_report,
    "photo_quality_report": quality.photo_quality_report,
    "rating_quality_report": quality.rating_quality_report,
    # Approximate answers and models
    "approx_locality_owner_counts": approx.approx_locality_owner_counts,
    "approx_country_top_localities": approx.approx_country_top_localities,
    "approx_tag_heavy_hitters": approx.approx_tag_heavy_hitters,
    "approx_movie_median_rating": approx.approx_movie_median_rating,
    "rating_bias_fit": models.rating_bias_fit,
    "baseline_rating_predictor": models.baseline_rating_predictor,
    "als_movie_factors": models.als_movie_factors,
    "als_recommendations": models.als_recommendations,
    # Streams (run until the available input is processed)
    "stream_locality_photo_counts": photo_streams.stream_locality_photo_counts,
    "stream_country_top_localities": photo_streams.stream_country_top_localities,
    "stream_hourly_uploads": photo_streams.stream_hourly_uploads,
    "stream_hourly_uploads_watermarked": photo_streams.stream_hourly_uploads_watermarked,
    "stream_photo_dedup": photo_streams.stream_photo_dedup,
    "stream_photo_dedup_within": reexports.stream_photo_dedup_within,
    "stream_genre_top_users": rating_streams.stream_genre_top_users,
    "stream_rating_feed_ingest": rating_streams.stream_rating_feed_ingest,
    "stream_ratings_upsert": rating_streams.stream_ratings_upsert,
}

# Jobs that also run on a folder of raw text exports.
TEXT_JOBS: dict[str, Job] = {
    "top_localities_with_tags": text_inputs.top_localities_with_tags,
    "country_top_localities": text_inputs.country_top_localities,
    "genre_top_users": text_inputs.genre_top_users,
    "recommend_top_movies": text_inputs.recommend_top_movies,
}

# Jobs whose result is published as text lines or tab-separated text.
WRITERS: dict[str, Callable[[SparkSession, str, str], None]] = {
    "top_localities_with_tags": reports.write_locality_report,
    "locality_report_lines": reports.write_locality_report,
    "country_top_localities": reports.write_country_report,
    "country_report_lines": reports.write_country_report,
    "genre_top_users": reports.write_genre_report,
    "genre_report_lines": reports.write_genre_report,
    "recommend_top_movies": reports.write_recommendation_report,
    "recommendation_report_lines": reports.write_recommendation_report,
    "place_hierarchy_lookup": reports.write_place_hierarchy_lookup,
    "place_locality_lookup": reports.write_place_locality_lookup,
    "photo_locality_tags": reports.write_photo_locality_tags,
    "photo_owner_places": reports.write_photo_owner_places,
    "load_rating_lines": ingest.write_rating_lines,
    "ratings_upsert": ingest.write_ratings_upsert,
}
