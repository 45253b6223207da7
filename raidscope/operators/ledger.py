"""The file ledger: which files were ingested and how many lines each has given.

All joins here are between per-file frames (one row per file), never per line,
so no single hot file can skew them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidscope.functions.labels import size_label
from raidscope.schemas import LEDGER_COLUMNS


def _now(now: dt.datetime):
    return F.lit(now).cast("timestamp_ntz")


def unprocessed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Catalog files whose id the ledger has never recorded."""
    return files.join(ledger.select("file_id"), "file_id", "left_anti")


def processed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    return files.join(ledger.select("file_id"), "file_id", "left_semi")


def file_state(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each catalog file with ``known`` and its consumed line count (0 when unknown)."""
    state = ledger.select("file_id", F.col("processed_lines").alias("__pl"), F.lit(True).alias("__known"))
    return files.join(state, "file_id", "left").select(
        "file_id",
        "file_path",
        F.coalesce("__known", F.lit(False)).alias("known"),
        F.coalesce("__pl", F.lit(0)).cast("long").alias("processed_lines"),
    )


def with_line_counts(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach ``line_count`` (0 when the file has no lines) from per-file counts."""
    return files.join(counts.select("file_path", "line_count"), "file_path", "left").withColumn(
        "line_count", F.coalesce("line_count", F.lit(0)).cast("long")
    )


def grown_files(files: DataFrame, ledger: DataFrame, counts: DataFrame) -> DataFrame:
    """Known files with more lines than the ledger says were consumed."""
    known = files.join(ledger.select("file_id", "processed_lines"), "file_id")
    return (
        with_line_counts(known, counts)
        .filter(F.col("line_count") > F.coalesce("processed_lines", F.lit(0)))
        .select("file_id", "file_path", F.coalesce("processed_lines", F.lit(0)).alias("processed_lines"), "line_count")
    )


def ledger_reconciliation(ledger: DataFrame, files: DataFrame, counts: DataFrame) -> DataFrame:
    """Every ledger row checked against the listing: current, grown, truncated or missing."""
    listed = with_line_counts(files.select("file_id", "file_path"), counts).select(
        "file_id", F.col("line_count").alias("__lc"), F.lit(True).alias("__listed")
    )
    joined = ledger.join(listed, "file_id", "left")
    pl = F.coalesce("processed_lines", F.lit(0))
    status = (
        F.when(F.col("__listed").isNull(), F.lit("missing"))
        .when(F.col("__lc") > pl, F.lit("grown"))
        .when(F.col("__lc") < pl, F.lit("truncated"))
        .otherwise(F.lit("current"))
    )
    return joined.select(
        "file_id", "file_path", "processed_lines", F.col("__lc").cast("long").alias("line_count"), status.alias("status")
    )


def event_counts(raids: DataFrame) -> DataFrame:
    """Stored events per file id."""
    return raids.groupBy("file_id").agg(F.count(F.lit(1)).alias("item_count"))


def file_item_counts(counts: DataFrame, raids: DataFrame) -> DataFrame:
    """Per collected file: its id, stored events and distinct lines."""
    files = counts.withColumn("file_id", F.md5("file_path"))
    return files.join(event_counts(raids), "file_id", "left").select(
        "file_path", "file_id", F.coalesce("item_count", F.lit(0)).alias("item_count"), "line_count"
    )


def file_ledger_rows(new_files: DataFrame, counts: DataFrame, raids: DataFrame, now: dt.datetime) -> DataFrame:
    """Ledger rows for newly loaded files, with event and line counts (0 when none)."""
    with_counts = with_line_counts(new_files, counts).join(event_counts(raids), "file_id", "left")
    return with_counts.select(
        "file_id",
        "file_name",
        "file_path",
        _now(now).alias("processed_at"),
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
        F.col("line_count").alias("processed_lines"),
        F.col("size_bytes").cast("long").alias("size_bytes"),
    )


def advance_offsets(ledger: DataFrame, grown: DataFrame, new_events: DataFrame, now: dt.datetime) -> DataFrame:
    """The ledger after grown files were read: their offsets, counts, sizes and times advance.

    ``grown`` carries ``file_id``, ``line_count`` and ``size_bytes`` of each file
    read; ``new_events`` are the events taken from lines after the old offsets.
    Every other row keeps all its values.
    """
    updates = grown.select(
        "file_id", F.col("line_count").alias("__lc"), F.col("size_bytes").alias("__size"), F.lit(True).alias("__hit")
    ).join(event_counts(new_events).withColumnRenamed("item_count", "__added"), "file_id", "left")
    joined = ledger.join(updates, "file_id", "left")
    hit = F.col("__hit").isNotNull()
    return joined.select(
        "file_id",
        "file_name",
        "file_path",
        F.when(hit, _now(now)).otherwise(F.col("processed_at")).alias("processed_at"),
        F.when(hit, F.col("item_count") + F.coalesce("__added", F.lit(0))).otherwise(F.col("item_count")).cast("long").alias("item_count"),
        F.when(hit, F.col("__lc")).otherwise(F.col("processed_lines")).cast("long").alias("processed_lines"),
        F.when(hit, F.col("__size")).otherwise(F.col("size_bytes")).cast("long").alias("size_bytes"),
    )


def upsert_ledger(ledger: DataFrame, inserted: DataFrame, grown: DataFrame, new_events: DataFrame, now: dt.datetime) -> DataFrame:
    """Ledger after a poll: advance grown files, then add rows for new files."""
    advanced = advance_offsets(ledger, grown, new_events, now)
    fresh = inserted.join(ledger.select("file_id"), "file_id", "left_anti")
    return advanced.unionByName(fresh.select(*LEDGER_COLUMNS))


def scan_report(files: DataFrame, ledger: DataFrame, raids: DataFrame, unread: DataFrame | None = None) -> DataFrame:
    """Per catalog file: name, path, time, root label, size in KB and events or ``Already processed``.

    Files whose ``file_id`` is in ``unread`` are named ``Unreadable``; a later run loads them.
    """
    known = ledger.select("file_id", F.lit(True).alias("__known")).dropDuplicates(["file_id"])
    joined = files.join(known, "file_id", "left").join(event_counts(raids), "file_id", "left")
    status = F.when(F.col("__known").isNotNull(), F.lit("Already processed")).otherwise(
        F.coalesce("item_count", F.lit(0)).cast("string")
    )
    if unread is not None:
        joined = joined.join(unread.select("file_id", F.lit(True).alias("__unread")).distinct(), "file_id", "left")
        status = F.when(F.col("__unread"), F.lit("Unreadable")).otherwise(status)
    return joined.select(
        "file_path",
        "file_name",
        "modified_at",
        F.concat(F.lit("["), F.col("source"), F.lit("]")).alias("source_label"),
        size_label("size_bytes").alias("size_label"),
        status.alias("status"),
    )


def scan_summary(dirs: DataFrame, files: DataFrame, ledger: DataFrame, raids: DataFrame) -> DataFrame:
    """Totals of a full scan: folders, files, events parsed, files saved and skipped."""
    known = ledger.select("file_id", F.lit(True).alias("__known")).dropDuplicates(["file_id"])
    per_file = files.select("file_id").join(known, "file_id", "left").join(event_counts(raids), "file_id", "left")
    # One global aggregate over folder rows and file rows together.
    tagged = per_file.select(
        F.lit(False).alias("__dir"), F.col("__known").isNull().alias("__new"), F.coalesce("item_count", F.lit(0)).alias("__items")
    ).unionByName(dirs.select(F.lit(True).alias("__dir"), F.lit(False).alias("__new"), F.lit(0).cast("long").alias("__items")))
    is_file = ~F.col("__dir")
    return tagged.agg(
        F.count_if(F.col("__dir")).alias("folders"),
        F.count_if(is_file).alias("files"),
        F.coalesce(F.sum(F.when(F.col("__new"), F.col("__items")).otherwise(0)), F.lit(0)).cast("long").alias("items_parsed"),
        F.count_if(F.col("__new") & (F.col("__items") > 0)).alias("files_saved"),
        F.count_if(is_file & ~F.col("__new")).alias("files_skipped"),
    )


def poll_summary(events: DataFrame) -> DataFrame:
    """Totals of one poll: new events and the number of files that gave them; one row."""
    return events.agg(
        F.count(F.lit(1)).alias("items_added"), F.count_distinct("file_id").alias("files_with_items")
    )
