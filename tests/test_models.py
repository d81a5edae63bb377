"""Approximate jobs against exact answers, and models against closed forms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rankflow.operators import biases
from rankflow.operators.biases import fit_biases
from rankflow.plans import approx, countries, genres, models
from rankflow.plans.localities import locality_tag_counts
from tests.tables import rating


def test_approx_owner_counts_within_bounds(spark, sf_small):
    est = {(r.country, r.locality): r.user_count for r in approx.approx_locality_owner_counts(spark, sf_small).collect()}
    exact = {(r.country, r.locality): r.user_count for r in countries.locality_user_counts(spark, sf_small).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[k] - c) <= 0.05 * c for k, c in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(0.8 * c <= est[k] <= 1.2 * c for k, c in exact.items())
    assert all(est[k] == 1 for k, c in exact.items() if c == 1)


def test_heavy_hitters_bounds(spark, sf_small):
    from rankflow.operators.photos import explode_ascii_tags
    from rankflow.sources.tables import read_table

    true = {r.tag: r.n for r in explode_ascii_tags(read_table(spark, sf_small, "photos").select("tags"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(true.values())
    est = {r.tag: r.est_count for r in approx.approx_tag_heavy_hitters(spark, sf_small).collect()}
    assert all(t in est for t, c in true.items() if c >= 0.001 * n)
    assert all(true.get(t, 0) >= 0.0005 * n for t in est)
    assert all(true.get(t, 0) <= e <= true.get(t, 0) + 0.0005 * n for t, e in est.items())


def test_heavy_hitters_tiny_capacity_still_bounded(spark):
    from rankflow.operators.sketches import heavy_hitters

    words = ["a"] * 50 + ["b"] * 30 + [f"w{i}" for i in range(40)]
    df = spark.createDataFrame([(w,) for w in words], "tag string").repartition(4)
    est = {r.tag: r.est_count for r in heavy_hitters(df, "tag", support=0.2, error=0.1).collect()}
    assert set(est) >= {"a", "b"} and est["a"] >= 50 and est["a"] - 50 <= 12


def test_median_rank_within_tolerance(spark, sf_small):
    from rankflow.sources.tables import read_table

    med = {r.movie_id: (r.rating_count, r.median_rating) for r in approx.approx_movie_median_rating(spark, sf_small).collect()}
    values = {}
    for r in read_table(spark, sf_small, "ratings").filter(F.col("rating").isNotNull()).collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    for movie, vals in values.items():
        n, m = med[movie]
        vals.sort()
        assert n == len(vals) and m in vals
        lo = sum(v < m for v in vals) + 1
        hi = sum(v <= m for v in vals)
        tol = max(1.0, 0.01 * n)
        assert lo - tol <= 0.5 * n <= hi + tol


def test_bias_fit_matches_exact_minimiser(spark):
    rows = [rating(u, m, float((u * 7 + m * 3) % 9) / 2 + 0.5) for u in range(1, 7) for m in range(1, 6) if (u + m) % 3]
    rows += [rating(1, 1, 5.0), rating(2, 2, None)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp")
    got = {(r.kind, r.id): r.bias for r in fit_biases(df, reg=10.0).collect()}
    data = [(u, m, v) for u, m, v, _ in rows if v is not None]
    users = sorted({u for u, _, _ in data})
    movies = sorted({m for _, m, _ in data})
    idx = {("user", u): i for i, u in enumerate(users)}
    idx.update({("movie", m): len(users) + i for i, m in enumerate(movies)})
    mu = np.mean([v for _, _, v in data])
    a = np.eye(len(idx)) * 10.0
    b = np.zeros(len(idx))
    for u, m, v in data:
        i, j = idx[("user", u)], idx[("movie", m)]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        b[i] += v - mu
        b[j] += v - mu
    x = np.linalg.solve(a, b)
    assert abs(got[("global", 0)] - mu) < 1e-9
    assert max(abs(got[k] - x[i]) for k, i in idx.items()) < 1e-6


def test_als_recommends_unseen_catalogued_movies(spark, sf_tiny):
    recs = models.als_recommendations(spark, sf_tiny, n=20)
    profile_movies = {r.movie_id for r in spark.read.parquet(f"{sf_tiny}/profile_ratings.parquet").collect()}
    got = recs.collect()
    assert 0 < len(got) <= 20 and not ({r.movie_id for r in got} & profile_movies)
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_genre_stats_consistent_with_top_users(spark, sf_small):
    top = genres.genre_top_users(spark, sf_small)
    stats = genres.genre_user_stats(spark, sf_small)
    joined = top.join(stats, ["genre", "user_id"])
    assert joined.count() == top.count()
    assert joined.filter(top["rating_count"] != stats["rating_count"]).count() == 0
    assert locality_tag_counts(spark, sf_small).filter(F.col("tag_count") < 1).count() == 0


def test_approx_country_ranking_lists_near_top_localities(spark, sf_small):
    exact = {(r.country, r.locality): r.user_count for r in countries.locality_user_counts(spark, sf_small).collect()}
    got = approx.approx_country_top_localities(spark, sf_small).collect()
    by_country = {}
    for (country, locality), c in exact.items():
        by_country.setdefault(country, []).append(c)
    for country, counts in by_country.items():
        listed = [r for r in got if r.country == country]
        assert [r.rank for r in sorted(listed, key=lambda r: r.rank)] == list(range(1, min(10, len(counts)) + 1))
        tenth = sorted(counts, reverse=True)[min(10, len(counts)) - 1]
        for r in listed:
            assert exact[(country, r.locality)] >= 0.9 * tenth
            assert abs(r.user_count - exact[(country, r.locality)]) <= 0.05 * exact[(country, r.locality)]


def test_als_beats_the_global_mean_on_held_out_ratings(spark, sf_small):
    from rankflow.operators.factors import latest_ratings, train_als
    from rankflow.sources.tables import read_table

    data = latest_ratings(read_table(spark, sf_small, "ratings")).withColumn(
        "_held_out", F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(5)) == 0
    )
    train = data.filter(~F.col("_held_out")).withColumn("rated_at", F.lit(None).cast("timestamp"))
    test = data.filter(F.col("_held_out"))
    model = train_als(train.select("user_id", "movie_id", "rating", "rated_at"))
    scored = model.als.transform(test.join(model.users, "user_id").join(model.movies, "movie_id"))
    mean = train.agg(F.avg("rating")).first()[0]
    rmse, base = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)),
    ).first()
    assert rmse < base


def test_als_takes_ids_beyond_32_bits(spark):
    from rankflow.operators.factors import factor_table, train_als

    far = 3_000_000_000
    rows = [(far + u, far + m, float(1 + (u + m) % 5), None) for u in range(4) for m in range(3)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp")
    learned = {(r.kind, r.id) for r in factor_table(train_als(ratings, rank=2, max_iter=2)).collect()}
    assert learned == {("user", far + u) for u in range(4)} | {("movie", far + m) for m in range(3)}


def test_bias_fit_plans_stay_small(spark, monkeypatch):
    joins, written = [], biases._written

    def noted(df, path):
        joins.append(df._jdf.queryExecution().analyzed().toString().count("Join Inner"))
        return written(df, path)

    monkeypatch.setattr(biases, "_written", noted)
    rows = [rating(u, m, float(u * m % 5 + 1)) for u in range(6) for m in range(u % 3, 5)]
    fit_biases(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp"))
    assert max(joins) == 2
