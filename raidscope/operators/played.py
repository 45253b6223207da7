"""Raids as they were played: repeated joins of one raid in a file are one raid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidscope.operators.lookups import with_map_name
from raidscope.operators.ordering import number_rows
from raidscope.sources.checkpoint import materialize

SLICE_EVENTS = 10_000


def raids_played(raids: DataFrame, aliases: DataFrame, slice_events: int = SLICE_EVENTS) -> DataFrame:
    """One row per longest run of events with one ``raid_id`` in a file, in the order of its lines.

    Events without ``raid_id`` are left out. Runs are found in slices of ``slice_events`` events and
    then joined at the slices' borders, so a huge file is spread over many tasks: only the first and
    the last run of each slice are ever ordered within a whole file.
    """
    events = raids.filter(F.col("raid_id") != "").select("file_path", "line_no", "event_ts", "raid_id", "map_raw", "dc_name")
    events = number_rows(events, [F.col("line_no")], ["file_path"], "place")
    events = events.withColumn("slice", F.floor((F.col("place") - 1) / slice_events))
    in_slice = Window.partitionBy("file_path", "slice").orderBy("place")
    begins = ~F.lag("raid_id").over(in_slice).eqNullSafe(F.col("raid_id"))
    events = events.withColumn("begins", begins.cast("long")).withColumn("run", F.sum("begins").over(in_slice))
    first = F.min_by(F.struct("raid_id", "map_raw", "dc_name"), "line_no").alias("first")
    merged = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    runs = events.groupBy("file_path", "slice", "run").agg(
        F.min("line_no").alias("first_line_no"), F.count("*").alias("join_count"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"), first,
    )
    last = F.max("run").over(Window.partitionBy("file_path", "slice"))
    runs = materialize(runs.withColumn("outer", (F.col("run") == 1) | (F.col("run") == last)))

    by_file = Window.partitionBy("file_path").orderBy("slice", "run")
    goes_on = (F.col("run") == 1) & F.lag("first.raid_id").over(by_file).eqNullSafe(F.col("first.raid_id"))
    border = runs.filter("outer").withColumn("new", (~goes_on).cast("long"))
    border = border.withColumn("raid", F.sum("new").over(by_file)).groupBy("file_path", "raid").agg(
        F.min_by("first", "first_line_no").alias("first"), F.min("first_line_no").alias("first_line_no"),
        F.sum("join_count").alias("join_count"), *merged,
    )
    columns = ["file_path", "first_line_no", "join_count", "first_ts", "last_ts", "first"]
    every = runs.filter("not outer").select(*columns).unionByName(border.select(*columns))
    named = with_map_name(every.select(*columns[:-1], "first.*"), aliases)
    return named.select("file_path", "first_line_no", "raid_id", "join_count", "first_ts", "last_ts", "map_name", "dc_name")
