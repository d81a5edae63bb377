"""Properties that hold whatever the data: bounds, exclusions and partition independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from rankflow.plans import countries, localities


def test_neighbourhood_never_outnumbers_its_locality(spark, sf_small):
    result = countries.country_top_localities(spark, sf_small)
    assert result.filter(F.col("neighbourhood_user_count") > F.col("user_count")).count() == 0


def test_result_independent_of_partitioning(spark, sf_small):
    first = sorted(tuple(r) for r in localities.top_localities_with_tags(spark, sf_small).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(tuple(r) for r in localities.top_localities_with_tags(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == second


def test_global_rank_over_many_partitions(spark):
    from rankflow.functions.ranking import rank_all

    rows = [(f"k{i:05d}", (i * 7919) % 97) for i in range(5000)]
    df = spark.createDataFrame(rows, "key string, n long").repartition(7)
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.key: r.rank for r in rank_all(df, [F.desc("n"), F.asc("key")]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected
