"""Photos passed through once per delay, with photo ids that are forgotten again.

Two streams follow each other.  The first dates the rows: a row arrives at the
latest upload time found in it and all rows before it.  The second keeps, for
each photo id, when its last passed row arrived, and forgets the id by a timer
once the delay is over.  So the state holds the ids of one delay only, however
long the stream runs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rankflow.sources.tables import PHOTOS, POSITION
from rankflow.streaming.common import BATCH_COLUMN, output_dir, read_batches, run_until_caught_up, stream_table, write_batch

BUCKETS = 1 << 14  # of photo ids that are remembered together
BLOCK = 1 << 20  # rows of a file whose running maximum is found in one task
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

UNDATED = 1  # timer of a row without a time, in milliseconds; due as soon as any row has one
MARKS = "latest timestamp, first timestamp"
TIMES = ["date_taken", "date_uploaded"]
# Times travel as microseconds, so that no time zone of a Python process matters.
PASSED = ", ".join(f"{f.name} {'bigint' if f.name in TIMES else f.dataType.simpleString()}" for f in PHOTOS)


def dated_rows(rows: DataFrame, latest, first) -> DataFrame:
    """Add ``arrived``, the latest ``date_uploaded`` of a row and all before it, by table order.

    ``latest`` and ``first`` are the latest and the first time of earlier rows.
    Rows before the first time of all arrive with it; ``arrived`` is null while
    there is none.  ``first`` is added as well.
    """
    if first is None:
        first = rows.filter("date_uploaded is not null").agg(F.min_by("date_uploaded", POSITION)).first()[0]
    rows = rows.withColumns({"_file": F.col(f"{POSITION}.file"), "_block": F.expr(f"{POSITION}.index div {BLOCK}")})
    blocks = rows.groupBy("_file", "_block").agg(F.max("date_uploaded").alias("_highest"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    blocks = blocks.select("_file", "_block", F.max("_highest").over(before).alias("_before"))
    so_far = Window.partitionBy("_file", "_block").orderBy(POSITION).rowsBetween(Window.unboundedPreceding, 0)
    first, latest = (F.lit(t).cast("timestamp") for t in (first, latest))
    highest = F.greatest(F.max("date_uploaded").over(so_far), F.col("_before"), latest)
    dated = rows.join(blocks, ["_file", "_block"]).withColumn("arrived", F.coalesce(highest, first))
    return dated.withColumn("first", first).drop("_file", "_block", "_before")


class PassOnce(StatefulProcessor):
    """Passes a photo's row unless one passed at most ``delay`` microseconds before it.

    Photo ids are dealt into buckets, and a bucket's remembered ids are read and
    written together.  A micro-batch's rows of one bucket are put in order in memory.
    """

    def __init__(self, delay: int):
        self.delay = delay

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.passed = handle.getListState("passed", "photo_id string, at bigint, until bigint")

    def recall(self) -> dict:
        """When each remembered photo's last passed row arrived, and until which millisecond that matters."""
        return {photo: (at, until) for photo, at, until in self.passed.get()} if self.passed.exists() else {}

    def remember(self, known: dict) -> None:
        if not known:
            self.passed.clear()
            return
        self.passed.put([(photo, at, until) for photo, (at, until) in known.items()])
        self.handle.registerTimer(min(UNDATED if until is None else until for _, until in known.values()))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known, passes = self.recall(), []
        for row in sorted(rows, key=lambda r: (r[BATCH_COLUMN], r["file"], r["index"])):
            last = known.get(row.photo_id, (None, None))[0]
            # Rows without a time arrive with the first one that has a time.
            since = row.first if last is None else last
            if row.photo_id not in known or (since is not None and row.arrived_at - since > self.delay):
                at = row.arrived_at
                known[row.photo_id] = at, None if at is None else (at + self.delay) // 1000 + 1
                passes.append(Row(**{f.name: row[f.name] for f in PHOTOS}))
        if passes:
            self.remember(known)
        return iter(passes)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now, known = timerValues.getCurrentWatermarkInMs(), self.recall()
        # The first time of all is known by now, and isn't later than a second from here.
        dated = {photo: (at, now + 1001 + self.delay // 1000 if until is None else until) for photo, (at, until) in known.items()}
        kept = {photo: (at, until) for photo, (at, until) in dated.items() if until > now}
        if kept != known:
            self.remember(kept)
        return iter(())

    def close(self) -> None:
        pass


def stream_photo_dedup_within(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              source_dir: str | None = None, delay: timedelta = timedelta(days=30),
                              max_files: int | None = None) -> DataFrame:
    """Photos without the re-exports that arrive within ``delay`` of the photo's last passed row.

    A dropped row doesn't prolong the delay.  Files that arrive later count as
    later rows of the table.
    """
    out = output_dir(spark, "stream-photo-dedup-within", out_dir)
    dated, marks, result = (os.path.join(out, name) for name in ("dated", "marks", "photos"))

    def date(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, marks, MARKS, before=batch_id, keep_batch=True)  # one row per batch
        latest, first = earlier.agg(F.max("latest"), F.min_by("first", F.when(F.col("first").isNotNull(), F.col(BATCH_COLUMN)))).first()
        write_batch(dated_rows(batch, latest, first), dated, batch_id)
        done = spark.read.parquet(os.path.join(dated, f"{BATCH_COLUMN}={batch_id}"))
        write_batch(done.agg(F.max("arrived").alias("latest"), F.max("first").alias("first")), marks, batch_id)

    photos = stream_table(spark, data_dir, "photos", source_dir, max_files)
    run_until_caught_up(photos.writeStream.foreachBatch(date), os.path.join(out, "dating"))

    schema = spark.read.parquet(dated).schema
    rows = spark.readStream.schema(schema).parquet(dated).withWatermark("arrived", "1 second").select(
        *[F.unix_micros(f.name).alias(f.name) if f.name in TIMES else f.name for f in PHOTOS],
        F.pmod(F.xxhash64("photo_id"), F.lit(BUCKETS)).alias("bucket"), BATCH_COLUMN, f"{POSITION}.*", "arrived", F.unix_micros("arrived").alias("arrived_at"), F.unix_micros("first").alias("first"),
    )
    passed = rows.groupBy("bucket").transformWithState(
        PassOnce(delay // timedelta(microseconds=1)), outputStructType=PASSED, outputMode="append", timeMode="EventTime")
    passed = passed.withColumns({name: F.timestamp_micros(name) for name in TIMES})
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # timers need it
    try:
        run_until_caught_up(passed.writeStream.outputMode("append").format("parquet").option("path", result), out)
    finally:
        spark.conf.set(STATE_STORE, before)
    return spark.read.schema(PHOTOS).parquet(result)
