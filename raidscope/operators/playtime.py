"""How long each machine was played on each day, from the times of its log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BREAK_SECONDS = 1800
_DAY = 86_400_000_000  # microseconds


def machine_name(file_path: Column) -> Column:
    """The first three folders of a path, such as ``/mnt/fleet/pc-000001``."""
    return F.substring_index(file_path, "/", 4)


def play_time(times: DataFrame, break_seconds: int = BREAK_SECONDS) -> DataFrame:
    """``machine, day, played_seconds`` from ``machine, event_ts``; null times are left out.

    Two neighbouring times at most ``break_seconds`` apart were played through. Within a slice of
    that length all times are so close, hence its first and last time say everything: tasks reduce
    their lines to one row for each slice, and only those rows are ordered within a machine.
    """
    limit = break_seconds * 1_000_000
    # Wall-clock microseconds, as a time zone's clock changes must not count.
    in_day = (F.hour("event_ts") * 3600 + F.minute("event_ts") * 60 + F.expr("extract(SECOND FROM event_ts)")) * 1_000_000
    times = times.filter(F.col("event_ts").isNotNull()).select(
        "machine", F.unix_date(F.to_date("event_ts")).cast("long").alias("day"), in_day.cast("long").alias("at")
    )
    slices = times.groupBy("machine", "day", F.floor(F.col("at") / limit).alias("slice")).agg(
        (F.col("day") * _DAY + F.min("at")).alias("first"), (F.col("day") * _DAY + F.max("at")).alias("last")
    )
    before = F.lag("last").over(Window.partitionBy("machine").orderBy("first"))
    slices = slices.withColumn("before", before).withColumn("midnight", F.col("day") * _DAY)
    # The time since the line before, if that was played through, else since the slice's first line.
    through = F.col("first") - F.col("before") <= limit
    since = F.when(through, F.col("before")).otherwise(F.col("first"))
    slices = slices.withColumn("since", since)
    own = F.struct("day", (F.col("last") - F.greatest("since", "midnight")).alias("played"))
    # What lies before midnight counts for the day on which it began.
    earlier = F.struct(F.floor(F.col("since") / _DAY).alias("day"), F.greatest(F.col("midnight") - F.col("since"), F.lit(0)).alias("played"))
    played = slices.select("machine", F.explode(F.array(own, earlier)).alias("part")).groupBy("machine", "part.day")
    return played.agg((F.sum("part.played") / 1_000_000).alias("played_seconds")).select(
        "machine", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "played_seconds"
    )
