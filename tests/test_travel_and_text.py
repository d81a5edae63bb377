"""Hand-worked cases: travel moves, distinctive tags, the saved place lookup and quoted movie lines."""

from __future__ import annotations

import datetime as dt

from rankflow.plans import countries, localities, text_inputs
from rankflow.sources.text_files import read_place_locality_lookup
from rankflow.sources.text_tables import read_quoted_movies
from tests.tables import EXAMPLE_PLACES, photo, write_tables
from tests.test_text_inputs import MOVIES, PHOTOS, PLACES, PROFILE, RATINGS, write

DAY = dt.datetime(2010, 5, 1, 9)


def taken(hours):
    return DAY + dt.timedelta(hours=hours)


def test_moves_within_and_between_days(spark):
    data = write_tables(spark, {"places": EXAMPLE_PLACES, "photos": [
        photo("1", "u1", "", "p1", taken=taken(0)),
        photo("2", "u1", "", "p2", taken=taken(1)),      # Bondi is Sydney: no move
        photo("3", "u1", "", "p4", taken=taken(2)),      # to Perth, Australia
        photo("4", "u1", "", "p5", taken=taken(50)),     # to Perth, United Kingdom, two days later
        photo("4", "u1", "", "p1", taken=taken(60)),     # a later row of photo 4 does not count
        photo("5", "u1", "", "p1", taken=dt.datetime(1970, 1, 1)),
        photo("6", "u2", "", "p1", taken=taken(0)),
        photo("7", "u2", "", "p4", taken=taken(0)),      # same time: ordered by photo id
        photo("8", "", "", "p5", taken=taken(3)),
    ]})
    assert sorted(tuple(r) for r in countries.locality_moves(spark, data).collect()) == [
        ("Australia", "Perth", "United+Kingdom", "Perth", 1, 1),
        ("Australia", "Sydney", "Australia", "Perth", 2, 2),
    ]


def test_distinctive_tags_leave_out_tags_of_all_localities(spark):
    data = write_tables(spark, {"places": EXAMPLE_PLACES, "photos": [
        photo("1", "u1", "sun beach beach", "p1"), photo("2", "u1", "sun river", "p4"),
    ]})
    got = [tuple(r)[:5] + (round(r.score, 6),) for r in localities.locality_distinctive_tags(spark, data).collect()]
    assert sorted(got) == [("Perth", 1, "river", 1, 1, 0.693147), ("Sydney", 1, "beach", 2, 1, 1.386294)]


def test_saved_place_lookup_keeps_the_last_line_and_text_as_written(spark, tmp_out):
    path = write(tmp_out, "lookup", 'a\tOld\nA\tNULL\na\t "New+Town" \n')
    assert {tuple(r) for r in read_place_locality_lookup(spark, path).collect()} == {
        ("a", ' "New+Town" '), ("A", "NULL")}


def test_quoted_movies_keep_commas_quotes_and_empty_genres(spark, tmp_out):
    path = write(tmp_out, "movies", '1,"Gamma, The ""Best"" ",Drama|\n2, Delta\\,\n')
    assert [tuple(r) for r in read_quoted_movies(spark, path).orderBy("movie_id").collect()] == [
        (1, 'Gamma, The "Best" ', "Drama|"), (2, " Delta\\", "")]


def test_jobs_on_a_text_folder(spark, tmp_out):
    for name, text in [("places.tsv", PLACES), ("photos.tsv", PHOTOS), ("movies.csv", MOVIES),
                       ("ratings.csv", RATINGS.split("\n", 1)[1]), ("profile.csv", PROFILE)]:
        write(tmp_out, name, text)
    assert text_inputs.top_localities_with_tags(spark, tmp_out).count() == 5
    assert ("Australia", 1, "Sydney", 4, "Manly", 2) in [
        tuple(r) for r in text_inputs.country_top_localities(spark, tmp_out).collect()]
    assert ("Drama", 3, 4, 1, 4.5, 3.5) in [tuple(r) for r in text_inputs.genre_top_users(spark, tmp_out).collect()]
    recommended = text_inputs.recommend_top_movies(spark, tmp_out).collect()
    assert [(r.movie_id, round(r.score, 6)) for r in recommended] == [(3, 1.5), (4, -1.5)]
