"""Live reports kept current as raid events stream in.

Streaming state holds only what must be remembered across micro-batches: one bit
for each line (so re-delivered lines count once) and small aggregates. Lookups, shares and ranks run in ``foreachBatch`` on aggregated rows.
Every report is written as a snapshot folder named by the micro-batch id; a
replayed micro-batch rewrites its own snapshot, and readers take the newest
complete one. Late and out-of-order events always count: there is no watermark.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from raidscope.operators import reports as RP
from raidscope.operators.common import newest_event_order
from raidscope.operators.lookups import with_map_name
from raidscope.operators.raids import stored_events
from raidscope.schemas import LINES, RAIDS
from raidscope.sources import fs
from raidscope.sources.checkpoint import materialize

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines whose delivery one row of state remembers.
BLOCK_LINES = 4096


def line_stream(spark: SparkSession, folder: str, name: str = "log_lines") -> DataFrame:
    """Collected lines as a stream: the file ``<name>.parquet`` in ``folder``, or all files below it."""
    table = f"{folder.rstrip('/')}/{name}.parquet"
    if fs.is_dir(spark, table):
        return spark.readStream.schema(LINES).option("recursiveFileLookup", "true").parquet(table)
    return spark.readStream.schema(LINES).option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _first_deliveries(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The events of one block of a file that were not delivered before; ``state`` has a bit for each line."""
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(BLOCK_LINES, np.uint8)
    for events in batches:
        events = events.drop_duplicates("line_no")
        place = events["line_no"].to_numpy() % BLOCK_LINES
        new = seen[place] == 0
        seen[place] = 1
        yield events[new].drop(columns="block")
    state.update((np.packbits(seen).tobytes(),))


def distinct_event_stream(lines: DataFrame, now: dt.datetime) -> DataFrame:
    """Stored events of a line stream, each once, however often its line is delivered.

    State holds one row of ``BLOCK_LINES`` bits for each file and block of line numbers.
    """
    events = stored_events(lines, now, distinct=False)
    # Times pass as text, as pandas cannot hold all that a log may contain.
    as_text = {f.name: "string" if f.name in ("event_ts", "ingested_at", "event_date") else f.dataType.simpleString() for f in RAIDS.fields}
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    first = (
        events.select(*(F.col(c).cast(t).alias(c) for c, t in as_text.items()), block)
        .groupBy("file_id", "block")
        .applyInPandasWithState(
            _first_deliveries, ", ".join(f"{c} {t}" for c, t in as_text.items()), "seen binary", "append", GroupStateTimeout.NoTimeout
        )
    )
    return first.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in RAIDS.fields))


def _snapshot_dir(out: str, name: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/{name}/batch_id={int(batch_id)}"


def write_snapshot(df: DataFrame, out: str, name: str, batch_id: int) -> None:
    """Write a report as one file. Groups that many tasks count come as ``repartition(1)``.

    Otherwise one task would hold the hash tables of all partitions at once.
    """
    df.coalesce(1).write.mode("overwrite").parquet(_snapshot_dir(out, name, batch_id))


def _complete_snapshots(spark: SparkSession, out: str, name: str) -> set[int]:
    listed = fs.list_dir(spark, f"{out.rstrip('/')}/{name}")
    found = [st for st in listed if st.is_dir and st.name.startswith("batch_id=") and fs.exists(spark, f"{st.path}/_SUCCESS")]
    return {int(st.name.split("=", 1)[1]) for st in found}


def latest_snapshots(spark: SparkSession, out: str, names: Sequence[str]) -> dict[str, DataFrame] | None:
    """The named reports as the newest micro-batch left them that completed them all, or None."""
    done = set.intersection(*(_complete_snapshots(spark, out, name) for name in names))
    return {name: spark.read.parquet(_snapshot_dir(out, name, max(done))) for name in names} if done else None


def latest_snapshot(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """The newest complete snapshot of a report, or None before the first one."""
    found = latest_snapshots(spark, out, [name])
    return found and found[name]


def stream_map_counts(
    lines: DataFrame, aliases: DataFrame, out: str, checkpoint_location: str, now: dt.datetime, available_now: bool = True
) -> StreamingQuery:
    """Running events per display map name (snapshot ``map_counts``).

    State holds a bit for each line and one count per raw map value; raw counts
    are aliased and merged per micro-batch.
    """
    raw = distinct_event_stream(lines, now).groupBy("map_raw").agg(F.count(F.lit(1)).alias("raid_count"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        merged = with_map_name(batch, aliases).groupBy("map_name").agg(F.sum("raid_count").cast("long").alias("raid_count"))
        write_snapshot(merged.repartition(1), out, "map_counts", epoch_id)

    return _start(raw.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_location, available_now)


_LATEST = ["file_id", "line_no", "event_ts", "ip", "map_raw", "raid_id", "dc_name", "dc_code"]


def stream_latest_raid(lines: DataFrame, out: str, checkpoint_location: str, now: dt.datetime, available_now: bool = True) -> StreamingQuery:
    """The newest event so far (snapshot ``latest_raid``); state is a single row.

    Ordering by (event time, file id, line) as a struct makes the running maximum
    the same event the batch report picks; a late but newer event replaces it.
    """
    events = stored_events(lines, now, distinct=False)
    best = events.agg(F.max(F.struct("event_ts", "file_id", "line_no", *[c for c in _LATEST if c not in ("event_ts", "file_id", "line_no")])).alias("r"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        row = batch.filter(F.col("r").isNotNull()).select(*[F.col(f"r.{c}").alias(c) for c in _LATEST])
        write_snapshot(row, out, "latest_raid", epoch_id)

    return _start(best.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_location, available_now)


class LiveReports:
    """``foreachBatch`` handler keeping every report current from new, distinct events.

    Per micro-batch it folds the new events into three small running tables (a
    daily rollup, the time span and the newest ``timeline`` events), each written
    as snapshot N from snapshot N-1, and derives the reports from them.
    """

    def __init__(self, spark: SparkSession, out: str, aliases: DataFrame, countries: DataFrame, timeline: int = 5):
        self.spark = spark
        self.out = out
        self.aliases = aliases
        self.countries = countries
        self.timeline = RP.timeline_limit(timeline)

    def _previous(self, name: str, batch_id: int) -> DataFrame | None:
        path = _snapshot_dir(self.out, name, batch_id - 1)
        if batch_id <= 0 or not fs.exists(self.spark, f"{path}/_SUCCESS"):
            return None
        return self.spark.read.parquet(path)

    def __call__(self, events: DataFrame, epoch_id: int) -> None:
        batch_id = int(epoch_id)
        events = materialize(events)
        fresh_rollup = RP.daily_rollup(events)
        fresh_span = events.agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")).filter(
            F.col("first_ts").isNotNull()
        )
        fresh_top = events.orderBy(*newest_event_order()).limit(self.timeline)
        rollup, span, top = fresh_rollup, fresh_span, fresh_top
        prev_rollup = self._previous("rollup", batch_id)
        if prev_rollup is not None:
            rollup = prev_rollup.unionByName(fresh_rollup).groupBy("event_date", "map_raw", "dc_name").agg(
                F.sum("raid_count").cast("long").alias("raid_count")
            )
            span = self._previous("span", batch_id).unionByName(fresh_span).agg(
                F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
            ).filter(F.col("first_ts").isNotNull())
            top = self._previous("timeline_events", batch_id).unionByName(fresh_top).orderBy(*newest_event_order()).limit(self.timeline)
        write_snapshot(rollup.repartition(1), self.out, "rollup", batch_id)
        write_snapshot(span, self.out, "span", batch_id)
        write_snapshot(top, self.out, "timeline_events", batch_id)
        self.publish(batch_id)

    def publish(self, batch_id: int) -> None:
        rollup, span, top = (
            self.spark.read.parquet(_snapshot_dir(self.out, name, batch_id)) for name in ("rollup", "span", "timeline_events")
        )
        maps = RP.map_distribution_from_rollup(rollup, self.aliases)
        as_events = rollup.select("dc_name", "raid_count")
        servers = RP.server_distribution_from_counts(as_events, self.countries)
        write_snapshot(maps, self.out, "map_distribution", batch_id)
        write_snapshot(servers, self.out, "server_distribution", batch_id)
        write_snapshot(RP.top_n_with_misc(RP.country_distribution(servers), 8), self.out, "country_top8_misc", batch_id)
        write_snapshot(RP.latest_raid(top), self.out, "latest_raid", batch_id)
        write_snapshot(RP.recent_raids(top, self.aliases, self.countries, self.timeline), self.out, "recent_raids", batch_id)
        write_snapshot(RP.time_span_from_bounds(span), self.out, "time_span", batch_id)


def live_reports(
    lines: DataFrame,
    aliases: DataFrame,
    countries: DataFrame,
    out: str,
    checkpoint_location: str,
    now: dt.datetime,
    timeline: int = 5,
    available_now: bool = True,
) -> StreamingQuery:
    handler = LiveReports(lines.sparkSession, out, aliases, countries, timeline)
    events = distinct_event_stream(lines, now)
    return _start(events.writeStream.foreachBatch(handler), checkpoint_location, available_now)


def _start(writer, checkpoint_location: str, available_now: bool, interval_seconds: int = 300) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{interval_seconds} seconds")
    return writer.start()
