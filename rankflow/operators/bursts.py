"""Weeks in which a tag was suddenly in fashion."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.text import is_ascii
from rankflow.operators.photos import tag_list
from rankflow.sources.tables import POSITION

TIE = 1e-9


def best_runs(weeks: Sequence[int], gains: Sequence[float], pauses: Sequence[float], price: float) -> list[tuple[int, int]]:
    """First and last position of the runs with the greatest total gain, each run costing ``price``.

    ``weeks`` are the numbers of the weeks that can gain, ``pauses`` what the
    weeks since the one before lose.  Of equal totals the fewest weeks win.
    """

    def better(a: tuple, b: tuple) -> tuple:
        return a if a[0] > b[0] + TIE or (a[0] > b[0] - TIE and a[1] < b[1]) else b

    # Total, weeks, and the runs as a chain (run, earlier runs); once outside a run, once inside.
    outside, inside = (0.0, 0, None), (-math.inf, 0, None)
    for k, week in enumerate(weeks):
        total, length, runs = inside
        if runs:
            (first, _), earlier = runs
            inside = total + pauses[k] + gains[k], length + week - weeks[k - 1], ((first, k), earlier)
        inside = better(inside, (outside[0] - price + gains[k], outside[1] + 1, ((k, k), outside[2])))
        outside = better(inside, outside)
    found, runs = [], outside[2]
    while runs:
        run, runs = runs
        found.append(run)
    return found[::-1]


def tag_bursts(photos: DataFrame) -> DataFrame:
    """``tag, first_week, last_week, photos, weight`` of every burst.

    ``photos`` has ``_pos, photo_id, tags, date_taken``; later rows of a photo
    id, and rows without an id or a known time, do not count.  A burst is a run
    of weeks in which the tag is better explained by twice its usual share of
    the photos, by more than the logarithm of the number of weeks.
    """
    known = (F.col("photo_id") != "") & (F.unix_micros("date_taken") != 0)
    week = F.to_date(F.date_trunc("week", "date_taken"))
    firsts = photos.filter(known).groupBy("photo_id").agg(F.min_by(F.struct("tags", week.alias("week")), POSITION).alias("p")).select("p.*")

    in_order = Window.orderBy("week")  # one row per week
    weeks = firsts.groupBy("week").agg(F.count(F.lit(1)).alias("size"))
    weeks = weeks.select("week", "size", F.row_number().over(in_order).alias("number"), F.sum("size").over(in_order).alias("so_far"))

    tags = F.explode(F.array_distinct(F.filter(tag_list("tags"), is_ascii)))
    used = firsts.select("week", tags.alias("tag")).groupBy("tag", "week").agg(F.count(F.lit(1)).alias("n"))
    rows = used.join(weeks, "week").groupBy("tag").agg(  # at most one entry per week
        F.sort_array(F.collect_list(F.struct("number", "week", "n", "size", "so_far"))).alias("used"), F.sum("n").alias("n"))
    rows = rows.withColumns({"weeks": weeks.agg(F.count(F.lit(1))).scalar(), "all": weeks.agg(F.sum("size")).scalar()})
    rows = rows.filter("2 * n < all")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                share = row["n"] / row["all"]
                without = math.log((1 - 2 * share) / (1 - share))
                used, before, gains, pauses = row["used"], 0, [], []
                for w in used:
                    gains.append(w["n"] * math.log(2) + (w["size"] - w["n"]) * without)
                    pauses.append((w["so_far"] - w["size"] - before) * without)
                    before = w["so_far"]
                for a, b in best_runs([w["number"] for w in used], gains, pauses, math.log(row["weeks"])):
                    found.append({"tag": row["tag"], "first_week": used[a]["week"], "last_week": used[b]["week"],
                                  "photos": sum(w["n"] for w in used[a:b + 1]), "weight": sum(gains[a:b + 1]) + sum(pauses[a + 1:b + 1])})
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("tag", pa.string()), ("first_week", pa.date32()), ("last_week", pa.date32()),
                        ("photos", pa.int64()), ("weight", pa.float64())])
    return rows.mapInArrow(find, "tag string, first_week date, last_week date, photos long, weight double")
