"""Where photographers were and when: their trips, and how crowded localities got.

Both read photos as :func:`rankflow.operators.moves.dated_photos` gives them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.operators.moves import dated_photos


def photographer_trips(located: DataFrame, gap: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """``owner, trip_start, trip_end, photos, localities, main_country, main_locality`` of every trip.

    A trip ends where the owner's next photo was taken more than ``gap`` later.
    Its main locality has most of its photos (ties: country, then locality).

    Photos are first counted in stretches of time as long as the gap.  Photos
    in one stretch always belong to one trip, so only an owner's stretches have
    to be ordered, and an owner with very many photos is no larger a task.
    """
    length = gap // dt.timedelta(microseconds=1)
    taken = F.unix_micros("date_taken")
    stretch = (taken - F.pmod(taken, F.lit(max(1, length)))).alias("stretch")
    by_place = dated_photos(located).groupBy("owner", stretch, "place").agg(
        F.count(F.lit(1)).alias("n"), F.min("date_taken").alias("first"), F.max("date_taken").alias("last"))
    stretches = by_place.groupBy("owner", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("owner").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = stretches.withColumn("start", F.when(pause.isNull() | (pause > length), F.col("first")))
    trip_start = F.max("start").over(in_order)
    trips = starts.select("owner", "stretch", trip_start.alias("trip_start"))
    return (
        by_place.join(trips, ["owner", "stretch"])
        .groupBy("owner", "trip_start", "place").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
        .groupBy("owner", "trip_start").agg(
            F.max("last").alias("trip_end"), F.sum("n").alias("photos"), F.count(F.lit(1)).alias("localities"),
            F.min(F.struct(-F.col("n"), F.col("place"))).alias("main"),
        )
        .select("owner", "trip_start", "trip_end", "photos", "localities",
                F.col("main.place.country").alias("main_country"), F.col("main.place.locality").alias("main_locality"))
    )


def locality_peak_presence(located: DataFrame) -> DataFrame:
    """``country, locality, peak_owners, peak_at``: the most owners present at one moment, and its first time.

    An owner is present from their first to their last photo of a UTC day in a
    locality, both moments included.  Nobody's presence goes on over midnight,
    so each day of a locality is swept on its own: arrivals and departures are
    added up in order of time.
    """
    day = F.to_date("date_taken").alias("day")
    stays = dated_photos(located).groupBy("place", day, "owner").agg(
        F.min("date_taken").alias("first"), F.max("date_taken").alias("last"))
    ends = F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("come"), F.lit(0).alias("go")),
                             F.struct(F.col("last").alias("at"), F.lit(0).alias("come"), F.lit(1).alias("go"))))
    moments = stays.select("place", "day", ends.alias("end")).groupBy("place", "day", F.col("end.at").alias("at")).agg(
        F.sum("end.come").alias("come"), F.sum("end.go").alias("go"))
    so_far = Window.partitionBy("place", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    present = F.sum(F.col("come") - F.col("go")).over(so_far) + F.col("go")  # who leaves now is still there
    peak = F.struct(present.alias("owners"), (-F.unix_micros("at")).alias("at"))
    return moments.select("place", peak.alias("peak")).groupBy("place").agg(F.max("peak").alias("peak")).select(
        "place.*", F.col("peak.owners").alias("peak_owners"), F.timestamp_micros(-F.col("peak.at")).alias("peak_at"))
