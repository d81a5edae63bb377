"""Importance, tag cores, bursts and panels against small exact versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankflow.operators import bursts, importance, nearby, panels, tag_graph
from rankflow.plans import countries, genres, tags
from rankflow.sources.tables import PHOTOS
from tests.tables import photo, rating, write_tables


def test_importance_equals_a_dense_solve(spark):
    rng = random.Random(61)
    nodes = [(c, str(k)) for k in range(30) for c in ("A", "B")]
    moves = {(*a, *b): rng.randint(1, 40) for a, b in (rng.sample(nodes, 2) for _ in range(250)) if a[1] > "12" or a[0] == "A"}
    table = spark.createDataFrame([(*k, n) for k, n in moves.items()],
                                  "from_country string, from_locality string, to_country string, to_locality string, moves long")
    names = sorted({k[:2] for k in moves} | {k[2:] for k in moves})
    walk = np.zeros((len(names), len(names)))
    for k, n in moves.items():
        walk[names.index(k[2:]), names.index(k[:2])] = n
    ends = walk.sum(axis=0)
    assert (ends == 0).any()  # localities that no move leaves
    walk = np.where(ends > 0, walk / np.maximum(ends, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * walk, np.full(len(names), 0.15))
    found = {(r.country, r.locality): r.importance for r in importance.locality_importance(table).collect()}
    assert sorted(found) == names and np.allclose([found[n] for n in names], exact, rtol=1e-6 * 50)
    assert importance.locality_importance(table.limit(0)).collect() == []


def peeled(links: set[tuple]) -> dict:
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
    left, core, k = {t: set(n) for t, n in near.items()}, {}, 0
    while left:
        tag = min(left, key=lambda t: len(left[t]))
        k = max(k, len(left[tag]))
        core[tag] = k
        for other in left.pop(tag):
            left[other].discard(tag)
    return {t: (len(near[t]), core[t]) for t in near}


def test_cores_equal_peeling(spark):
    rng = random.Random(62)
    photos, owners = [], defaultdict(set)
    for k in range(500):
        owner, own = rng.choice(["u1", "u2", "u3", "u4", "", None]), rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(0, 4))
        own += [t for t in ("é", "Sun", "") if rng.random() < 0.3]
        photos.append(photo(str(k % 300), owner, " ".join(own), "p"))
        split = " ".join(own).rstrip(" ")
        for a, b in itertools.permutations({t for t in split.split(" ") if t.isascii()} if split else (), 2):
            owners[a, b].update({owner} if owner else ())
    folder = write_tables(spark, {"photos": photos})
    for least in (2, 3):
        links = {pair for pair, names in owners.items() if len(names) >= least}
        found = {r.tag: (r.links, r.core) for r in tags.tag_cores(spark, folder, least).collect()}
        assert found == peeled(links)
    assert tag_graph.cores(spark.createDataFrame([], "tag string, other string")).collect() == []


def test_linked_tags_are_numbers(spark):
    photos = [photo(str(k), f"u{k % 2}", "sun sea" if k < 2 else "sun sky", "p") for k in range(3)]
    links, names = tag_graph.tag_links(spark.createDataFrame(photos, PHOTOS))
    name = {r.tag: r["name"] for r in names.collect()}
    assert dict(links.dtypes) == {"tag": "bigint", "other": "bigint"}
    assert sorted((name[r.tag], name[r.other]) for r in links.collect()) == [("sea", "sun"), ("sun", "sea")]


def all_choices(gains: list[float], price: float) -> tuple[float, int, list]:
    """The best set of weeks by trying each."""
    best = (0.0, 0, [])
    for chosen in itertools.product([0, 1], repeat=len(gains)):
        runs = [[k for k, _ in g] for on, g in itertools.groupby(enumerate(chosen), lambda x: x[1]) if on]
        total = sum(g for g, on in zip(gains, chosen) if on) - price * len(runs)
        if total > best[0] + 1e-9 or (total > best[0] - 1e-9 and sum(chosen) < best[1]):
            best = (total, sum(chosen), [(r[0], r[-1]) for r in runs])
    return best


def test_bursts_equal_trying_every_choice(spark):
    rng = random.Random(63)
    monday, photos, seen = dt.datetime(2010, 3, 1), [], defaultdict(list)
    weeks = [0, 1, 2, 3, 7, 8, 9, 11, 12, 13]
    for k in range(700):
        week = rng.choice(weeks)
        own = {t for t, busy in (("fair", {2, 3, 7}), ("rain", {9, 12}), ("once", {13}), ("most", set(weeks)))
               if rng.random() < (0.55 if week in busy else 0.04)}
        when = monday + dt.timedelta(days=7 * week, minutes=rng.randint(0, 7 * 24 * 60 - 1))
        photos.append(photo(str(k), "u", " ".join(sorted(own)), "p", taken=when))
        seen[week].append(own)
    photos += [photos[0], photo("1", "u", "fair", "p", taken=monday), photo("x", "u", "fair", "p"), photo("", "u", "fair", "p", taken=monday)]
    expected = set()
    for tag in ("fair", "rain", "once", "most"):
        share = sum(tag in own for w in weeks for own in seen[w]) / 700
        if share >= 0.5:
            continue
        counts = [sum(tag in own for own in seen[w]) for w in weeks]
        gains = [n * math.log(2) + (len(seen[w]) - n) * math.log((1 - 2 * share) / (1 - share)) for w, n in zip(weeks, counts)]
        for a, b in all_choices(gains, math.log(len(weeks)))[2]:
            day = [(monday + dt.timedelta(days=7 * weeks[k])).date() for k in (a, b)]
            expected.add((tag, *day, sum(counts[a:b + 1]), round(sum(gains[a:b + 1]), 6)))
    found = tags.tag_bursts(spark, write_tables(spark, {"photos": photos})).collect()
    assert {(*tuple(r)[:4], round(r.weight, 6)) for r in found} == expected and len(expected) > 3


def test_best_runs_on_random_series():
    rng = random.Random(64)
    for _ in range(300):
        gains = [rng.choice([-2.0, -1.0, 0.0, 1.0, 2.0, 3.0]) for _ in range(9)]
        weeks = [k for k, g in enumerate(gains) if g > -1]  # the others have no photo with the tag
        pauses = [sum(gains[a + 1:b]) for a, b in zip([-1, *weeks], weeks)]
        runs = bursts.best_runs(weeks, [gains[k] for k in weeks], pauses, 1.5)
        total = sum(sum(gains[weeks[a]:weeks[b] + 1]) - 1.5 for a, b in runs)
        best = all_choices(gains, 1.5)
        assert (total, sum(weeks[b] - weeks[a] + 1 for a, b in runs)) == best[:2]


def test_panel_follows_the_weights(spark):
    # Heavy user 0 has eight ratings, users 1 to 4 one each: each rater comes first equally often.
    ratings = spark.createDataFrame([rating(0, m, 3.0) for m in range(8)] + [rating(u, 0, 4.0) for u in range(1, 5)] + [rating(9, 1, math.nan)],
                                    "user_id long, movie_id long, rating double, rated_at timestamp")
    movies = spark.createDataFrame([(m, "Drama") for m in range(8)] * 2, "movie_id long, genre string")
    first, second = Counter(), Counter()
    rounds = 150
    draws = [panels.weighted_rating_sample(ratings, movies, 2, seed).select(F.lit(seed).alias("seed"), "user_id", "movie_id") for seed in range(rounds)]
    table = draws[0]
    for draw in draws[1:]:
        table = table.unionByName(draw)
    pairs = defaultdict(list)
    for r in table.collect():
        pairs[r.seed].append(r.user_id)
    for users in pairs.values():
        first.update(set(users))
        second[tuple(sorted(users)) == (0, 0)] += 1
    # Chance that a light user is among two draws: 1/5 + 1/5 (a heavy rating first) * 1/(5 - 1/8) + 3/5 * 1/4.
    light = 1 / 5 + 1 / 5 / (5 - 1 / 8) + 3 / 5 / 4
    for user in range(1, 5):
        assert abs(first[user] / rounds - light) < 4 * math.sqrt(light * (1 - light) / rounds)


def test_panel_does_not_depend_on_partitions(spark, sf_small):
    whole = genres.weighted_rating_sample(spark, sf_small, n=50, seed=3)
    ratings, movies = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("ratings", "movies"))
    again = panels.weighted_rating_sample(ratings.repartition(7).orderBy(F.rand(1)), genres.movie_genres(spark, sf_small).repartition(5), 50, 3)
    assert sorted(whole.collect()) == sorted(again.collect()) and movies.count() > 0
    assert whole.groupBy("genre").count().filter("count > 50").count() == 0
    assert sorted(genres.weighted_rating_sample(spark, sf_small, n=50, seed=4).collect()) != sorted(whole.collect())


@pytest.mark.parametrize("k", [3, 10])
def test_nearest_localities_of_any_density(spark, k):
    rng = random.Random(65)
    points = [(-17.0, 179.99), (-17.0, -179.99), (90.0, 5.0), (89.99, -100.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (-0.0, 0.0)]
    points += [(48.85 + rng.gauss(0, 1e-4), 2.35 + rng.gauss(0, 1e-4)) for _ in range(60)]  # a crowd within metres
    points += [(10.0, 20.0)] * 30 + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    rows = [("AB"[n % 2], f"L{n:03}", *p) for n, p in enumerate(points)]
    found = defaultdict(list)
    for r in nearby.nearest_localities(spark.createDataFrame(rows, "country string, locality string, latitude double, longitude double"), k).collect():
        found[r.country, r.locality].append((r.rank, r.near_country, r.near_locality))

    def distance(a, b):
        (p, q), (r, s) = (map(math.radians, x[2:]) for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return round(2 * 6371.0088 * math.asin(math.sqrt(min(1, h))), 6)

    for row in rows:
        near = sorted((distance(row, other), *other[:2]) for other in rows if other is not row)[:k]
        assert sorted(found[row[:2]]) == [(n, *other[1:]) for n, other in enumerate(near, 1)], row


def test_nearest_among_few(spark):
    two = spark.createDataFrame([("A", "x", 1.0, 1.0), ("A", "y", 1.0, -179.0)], "country string, locality string, latitude double, longitude double")
    assert sorted(tuple(r)[:5] for r in nearby.nearest_localities(two).collect()) == [("A", "x", 1, "A", "y"), ("A", "y", 1, "A", "x")]
    assert nearby.nearest_localities(two.limit(1)).collect() == []


def test_trips_end_after_the_gap(spark):
    from tests.tables import EXAMPLE_PLACES

    day = dt.datetime(2010, 5, 1, 9)
    taken = [(0, "p1"), (72, "p4"), (144, "p4"), (217, "p5"), (300, "p1")]
    folder = write_tables(spark, {"places": EXAMPLE_PLACES, "photos": [
        photo(str(n), "u1", "", p, taken=day + dt.timedelta(hours=h)) for n, (h, p) in enumerate(taken)]})
    rows = sorted(tuple(r) for r in countries.photographer_trips(spark, folder).collect())
    hours = [((r[1] - day).total_seconds() / 3600, (r[2] - day).total_seconds() / 3600, *r[3:]) for r in rows]
    assert hours == [(0, 144, 3, 2, "Australia", "Perth"), (217, 217, 1, 1, "United+Kingdom", "Perth"), (300, 300, 1, 1, "Australia", "Sydney")]


def test_presence_counts_both_ends(spark):
    from tests.tables import EXAMPLE_PLACES

    def at(hour, owner, n):
        return photo(f"{owner}{n}", owner, "", "p1", taken=dt.datetime(2010, 5, 1, hour))

    folder = write_tables(spark, {"places": EXAMPLE_PLACES, "photos": [at(8, "a", 1), at(10, "a", 2), at(10, "b", 1), at(12, "b", 2), at(12, "c", 1)]})
    assert [tuple(r) for r in countries.locality_peak_presence(spark, folder).collect()] == [
        ("Australia", "Sydney", 2, dt.datetime(2010, 5, 1, 10))]
