"""The text exports give the same analyses as the Parquet tables (the worked example as text)."""

from __future__ import annotations

import os
import tempfile

import pytest

from rankflow.operators.countries import country_top_localities
from rankflow.operators.genres import genre_top_users, movie_genres
from rankflow.sources.text_tables import  read_ratings

PLACES = """p1\tx\tx\tx\tx\t7\t/Australia/NSW/Sydney
p2\tx\tx\tx\tx\t22\t/Australia/NSW/Sydney/Bondi
p3\tx\tx\tx\tx\t22\t/Australia/NSW/Sydney/Manly
p4\tx\tx\tx\tx\t7\t/Australia/WA/Perth/
p5\tx\tx\tx\tx\t7\t/United+Kingdom/Scotland/Perth
p6\tx\tx\tx\tx\t8\t/Australia/NSW
p7\tx\tx\tx\tx\t7\t
"""
PHOTOS = """1\tu1\tbeach sun\tx\tp1
2\tu2\tbeach beach\tx\tp2
3\tu3\tcafé\tx\tp3
4\tu4\t\tx\tp3
5\tu2\triver  sun \tx\tp4
6\tu5\triver\tx\tp5
7\tu1\thill\tx\tp6
8\tu1\tlost\tx\tp7
9\tu1\tshort
"""
MOVIES = """1,Alpha (2001),Action|Comedy
2,Beta (2002),Action
3,"Gamma, The (2003)",Comedy
4,E=mc2 (2004),Drama
5,Flat (2005),Drama
"""
RATINGS = """userId,movieId,rating,timestamp
1,1,5,0
1,2,1,0
1,3,4,0
1,4,2,0
2,1,4,0
2,2,2,0
2,3,5,0
2,9,1,0
3,1,4,0
3,5,4,0
4,2,4.5,0
4,5,4.5,0
4,9,1.5,0
"""
PROFILE = """0,1,5,1400000000,Alpha (2001)
0,2,2,1400000000,Beta (2002)
"""


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(path)
    with open(os.path.join(path, "part-00000.txt"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture(scope="module")
def text_dir():
    folder = tempfile.mkdtemp(prefix="rankflow-text-")
    for name, text in [("places", PLACES), ("photos", PHOTOS), ("movies", MOVIES), ("ratings", RATINGS),
                       ("profile", PROFILE)]:
        write(folder, name, text)
    return folder


def test_malformed_rating_fails_or_drops(spark):
    folder = tempfile.mkdtemp()
    # A made-up rating export with a header it was not told about and a NaN rating.
    path = write(folder, "r", "userId,movieId,rating\n1,2,NaN\n1,3,4.0\n")
    with pytest.raises(Exception):
        read_ratings(spark, path).collect()
    assert [tuple(r) for r in read_ratings(spark, path, on_error="drop").collect()] == [(1, 3, 4.0)]
