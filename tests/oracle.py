"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["places", "photos", "movies", "ratings", "profile_ratings", "rating_lines"]


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, data_dir: str):
    cols, expected = duckdb_rows(sql, data_dir)
    actual = [tuple(r) for r in spark_df.select(*spark_df.columns).collect()]
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    a, e = normalised(actual), normalised(expected)
    if a != e:
        missing = [r for r in e if r not in set(a)][:5]
        extra = [r for r in a if r not in set(e)][:5]
        raise AssertionError(f"{len(a)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
