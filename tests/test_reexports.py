"""Photo re-exports dropped within a delay, against a loop over all rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from rankflow.sources.tables import PHOTOS
from rankflow.streaming import reexports
from tests.tables import photo
from tests.test_streaming import land, sorted_rows

DELAY = dt.timedelta(days=30)
START = dt.datetime(2012, 10, 20, 0, 30)  # clocks changed in the week after


def passed(rows: list[tuple]) -> list[tuple]:
    """The rows that come through, one by one."""
    dates = [r[6] for r in rows if r[6]]
    latest, last, found = min(dates[:1], default=None), {}, []
    for row in rows:
        latest = max(filter(None, [latest, row[6]]), default=None)
        since = last.get(row[0])
        if row[0] not in last or (since and latest - since > DELAY):
            last[row[0]] = latest
            found.append(row)
    return sorted(found, key=repr)


def made_up_photos(seed: int, undated: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for k in range(240):
        when = START + dt.timedelta(days=k, minutes=rng.randint(-40_000, 1_000))
        when = when if k >= undated and rng.random() < 0.9 else None
        rows.append(photo(str(rng.choice([1, 2, rng.randint(3, 60)])), f"u{k}", f"edit{k}", "p", uploaded=when,
                          taken=START + dt.timedelta(minutes=10 * k)))
    return rows


@pytest.mark.parametrize("cuts, undated", [([], 5), ([60, 61, 150], 0), ([40, 90], 70)])
def test_equals_a_loop_however_the_stream_is_cut(spark, cuts, undated):
    rows, landing, out = made_up_photos(len(cuts), undated), tempfile.mkdtemp(), tempfile.mkdtemp()
    for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        land(spark, landing, f"part-{n}", rows[a:b], PHOTOS)
        got = reexports.stream_photo_dedup_within(spark, "", out, landing)  # each run starts again from the checkpoints
        assert sorted_rows(got) == passed(rows[:b])


def test_a_row_exactly_the_delay_later_is_dropped(spark):
    landing = tempfile.mkdtemp()
    times = [START, START + DELAY, START + DELAY + dt.timedelta(microseconds=1), START + 2 * DELAY]
    land(spark, landing, "a", [photo("1", "u", str(n), "p", uploaded=t) for n, t in enumerate(times)], PHOTOS)
    assert sorted(r.tags for r in reexports.stream_photo_dedup_within(spark, "", None, landing).collect()) == ["0", "2"]


def test_photo_ids_are_forgotten(spark):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    for n in range(4):
        rows = [photo(f"{n}-{k}", "u", "", "p", uploaded=START + 40 * n * dt.timedelta(days=1)) for k in range(20)]
        land(spark, landing, f"part-{n}", rows, PHOTOS)
        reexports.stream_photo_dedup_within(spark, "", out, landing)
    kept = spark.read.format("statestore").option("stateVarName", "passed").load(f"{out}/_checkpoint")
    assert kept.count() <= 40


def test_photo_ids_are_remembered_in_buckets(spark, monkeypatch):
    monkeypatch.setattr(reexports, "BUCKETS", 4)
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    land(spark, landing, "a", [photo(str(k), "u", "", "p", uploaded=START) for k in range(40)], PHOTOS)
    assert reexports.stream_photo_dedup_within(spark, "", out, landing).count() == 40
    kept = spark.read.format("statestore").option("stateVarName", "passed").load(f"{out}/_checkpoint")
    assert (kept.count(), kept.select("key").distinct().count()) == (40, 4)
