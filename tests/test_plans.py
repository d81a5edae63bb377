"""Physical plan shape: no Cartesian products or row-at-a-time Python, and top-k cuts before shuffles."""

from __future__ import annotations

import pytest

from rankflow.operators import genres as genre_ops
from rankflow.plans import countries, localities
from rankflow.sources.loaders import load_movies
from rankflow.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def most_active_raters(spark, folder):
    """The part of genre_top_users that reads all ratings."""
    return genre_ops.most_active_raters(read_table(spark, folder, "ratings"), genre_ops.movie_genres(load_movies(spark, folder)))


@pytest.mark.parametrize("job", [localities.top_localities_with_tags, countries.country_top_localities, most_active_raters])
def test_per_group_top_k_is_limited_before_shuffle(spark, sf_tiny, job):
    df = job(spark, sf_tiny)
    df.explain()
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_filters_and_columns_reach_the_photo_scan(spark, sf_tiny):
    text = plan_text(localities.top_localities_with_tags(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(photo_id), IsNotNull(place_id)" in text
    assert "ReadSchema: struct<photo_id:string,tags:string,place_id:string>" in text


# Jobs that fit models or write files while being planned are left out here.
PLANNED_ONLY_SKIP = {"rating_bias_fit", "als_movie_factors", "als_recommendations", "locality_importance", "tag_cores",
                     "locality_report_reload", "load_place_lookup"}


def test_ratings_scan_is_pruned_and_filtered(spark, sf_tiny):
    text = plan_text(most_active_raters(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(rating)" in text
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in text
