"""Ingest jobs: full scan, full rebuild and incremental poll into an ``EventStore``.

Every job lists the roots, decides which files (or which lines of them) are new
against the ledger, reads only those, and appends one batch: events and rejected
lines first, the ledger snapshot after, then the commit. Events and line offsets come from one
read of each file, so they always agree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidscope.functions.text import file_id
from raidscope.operators import catalog as C
from raidscope.operators import ledger as G
from raidscope.operators.common import local_lookup
from raidscope.operators.raids import fill_defaults, raid_event, rejection
from raidscope.schemas import LEDGER, LOG_ROOT, RAIDS
from raidscope.sources.checkpoint import materialize
from raidscope.sources.listing import discover_files, list_dirs
from raidscope.sources.store import EventStore
from raidscope.sources.text import read_lines

IDENTITIES = ("path", "relative")


@dataclass
class ScanBatch:
    """What one ingest run appends, and its reports; nothing is written yet."""

    batch_id: int
    generation: int
    events: DataFrame
    rejected: DataFrame
    ledger: DataFrame | None
    report: DataFrame | None = None
    summary: DataFrame | None = None


def _roots(roots) -> list[tuple[str, str]]:
    pairs = list(roots.items()) if isinstance(roots, dict) else list(roots)
    pairs = [(r, s) for r, s in pairs if r and str(r).strip()]
    if not pairs:
        raise ValueError("at least one root is required")
    return pairs


def catalog_files(spark: SparkSession, roots, mount: str | None = None, identity: str = "path") -> DataFrame:
    """Distinct application logs of the roots, keyed by ``file_key`` and its ``file_id``.

    ``identity="path"`` identifies a file by its full path; ``"relative"`` by its
    path below the root, so an archived copy of a loaded file is the same file.
    """
    if identity not in IDENTITIES:
        raise ValueError(f"identity must be one of {IDENTITIES}")
    listed = discover_files(spark, _roots(roots), mount)
    files = C.distinct_files(C.log_file_catalog(listed))
    if identity == "relative":
        # Copies in live and archive roots are one file; the live copy (a superset of
        # the archived prefix) wins.
        keyed = files.withColumn("file_key", C.relative_path())
        live_first = F.struct(F.when(F.col("source") == LOG_ROOT, 0).otherwise(1), F.col("file_path"))
        keyed = keyed.groupBy("file_key").agg(F.min_by(F.struct(*keyed.columns), live_first).alias("w")).select("w.*")
    else:
        keyed = files.withColumn("file_key", F.col("file_path"))
    return keyed.withColumn("file_id", file_id(F.col("file_key")))


def ledger_by_identity(spark: SparkSession, ledger: DataFrame, roots, identity: str) -> DataFrame:
    """The ledger with ids as ``identity`` makes them, so files known by path stay known.

    For ``"relative"``, a path below one of the ``roots`` becomes the path below the deepest of
    them; of copies that are then one file, the row with the most consumed lines counts.
    """
    if identity == "path":
        return ledger
    known = local_lookup(spark, [(r.rstrip("/"),) for r, _ in roots], "root string").distinct()
    parts = F.split("file_path", "/", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    paths = ledger.select("file_path").distinct().filter(F.size(parts) > 1)
    below = paths.withColumn("root", F.explode(above)).join(known, "root")
    deepest = below.groupBy("file_path").agg(F.max_by("root", F.length("root")).alias("root"))
    moved = ledger.join(deepest, "file_path", "left").withColumn("file_path", F.coalesce(C.relative_path(), "file_path"))
    moved = moved.withColumn("file_id", file_id(F.col("file_path")))
    row = F.struct(*(F.col(c) for c in LEDGER.fieldNames()))
    furthest = F.struct(F.coalesce("processed_lines", F.lit(0)), "processed_at")
    return moved.groupBy("file_id").agg(F.max_by(row, furthest).alias("row")).select("row.*")


def _event_payload(line: Column) -> list[Column]:
    """Raid lines keep their parsed fields, rejected ones their text; other lines are counted only."""
    reason = rejection(line)
    return [
        raid_event(line).alias("event"),
        F.when(reason.isNotNull(), F.struct(line.alias("line"), reason.alias("reason"))).alias("rejected"),
    ]


def _read(spark, files: DataFrame, mount):
    """Read the listed files once: numbered lines with parsed events, and per-file stats."""
    paths = [r.file_path for r in files.select("file_path").distinct().collect()]
    read = read_lines(spark, paths, mount, payload=_event_payload, verify=False)
    keys = files.select("file_path", "file_id", "file_key")
    return read.lines.join(keys, "file_path"), read.files.join(keys, "file_path")


def _usable(stats: DataFrame, flush: bool = False) -> DataFrame:
    """``file_id, usable`` for every file read whole: its lines, less a last one without an end.

    Such a line may be half written. It is held back until it ends, or taken with ``flush``.
    """
    held = F.when(F.col("terminated") | F.lit(bool(flush)), F.lit(0)).otherwise(F.lit(1))
    return stats.filter("whole").select("file_id", (F.col("line_count") - held).alias("usable"))


def _found(lines: DataFrame) -> DataFrame:
    """The events and rejected lines among ``lines``, computed once for all that is made from them."""
    rejected = F.col("rejected").isNotNull()
    found = lines.filter(F.col("event").isNotNull() | rejected)
    return materialize(found.select("file_id", F.when(rejected, F.col("file_key")).alias("file_key"), "line_no", "event", "rejected"))


def _stored(lines: DataFrame, now: dt.datetime) -> DataFrame:
    events = lines.filter(F.col("event").isNotNull()).select("file_id", "line_no", "event.*")
    return fill_defaults(events, now)


def _rejected(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("rejected").isNotNull()).select(F.col("file_key").alias("file_path"), "line_no", "rejected.*")


def _ledger_rows(files: DataFrame, stats: DataFrame, events: DataFrame, now: dt.datetime, lines_col: str) -> DataFrame:
    counts = stats.select("file_id", F.col(lines_col).alias("line_count"))
    per_file = files.select("file_id", F.col("file_name"), F.col("file_key").alias("file_path"), "size_bytes")
    with_counts = per_file.join(counts, "file_id", "left").join(G.event_counts(events), "file_id", "left")
    return with_counts.select(
        "file_id",
        "file_name",
        "file_path",
        F.lit(now).cast("timestamp_ntz").alias("processed_at"),
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("processed_lines"),
        F.col("size_bytes").cast("long").alias("size_bytes"),
    )


def plan_full_scan(
    spark: SparkSession,
    roots,
    store: EventStore,
    now: dt.datetime,
    mount: str | None = None,
    identity: str = "path",
    initial_ledger: DataFrame | None = None,
    rebuild: bool = False,
) -> ScanBatch:
    """Load every catalogued file the ledger has not recorded; known files are skipped even if grown.

    A last line without a line end is left to a later poll. Files that could not be read whole
    are reported as unreadable and not recorded, so the next scan or poll reads them.

    With ``rebuild=True`` the ledger starts empty and the batch opens a new
    generation, replacing all earlier events and ledger rows when committed.
    """
    roots = _roots(roots)
    files = catalog_files(spark, roots, mount, identity)
    ledger = spark.createDataFrame([], LEDGER) if rebuild else store.ledger(initial_ledger)
    ledger = ledger_by_identity(spark, ledger, roots, identity)
    # One listing snapshot (one row per file) serves the read, the ledger and the reports.
    files = materialize(files)
    new = materialize(G.unprocessed_files(files, ledger))
    lines, stats = _read(spark, new, mount)
    usable = _usable(stats)
    found = _found(lines.join(usable, "file_id").filter(F.col("line_no") <= F.col("usable")))
    events = _stored(found, now)
    state = new.join(usable.select("file_id", F.lit(True).alias("__whole")), "file_id", "left")
    done = F.col("__whole").isNotNull() | (F.col("size_bytes") == 0)
    read, unread = state.filter(done), state.filter(~done)
    rows = _ledger_rows(read, usable, events, now, "usable")
    report_files = files.withColumn("file_path", F.col("file_key"))
    report = G.scan_report(report_files, ledger, events, unread)
    summary = G.scan_summary(list_dirs(spark, roots, mount), report_files, ledger, events)
    generation = store.generation() + 1 if rebuild else store.generation()
    new_ledger = rows if rebuild else ledger.unionByName(rows)
    return ScanBatch(store.next_batch_id(), generation, events, _rejected(found), new_ledger, report, summary)


def commit(store: EventStore, batch: ScanBatch, now: dt.datetime) -> bool:
    """Append a planned batch; the store gives it its final id."""
    store.refresh()
    batch.batch_id = store.next_batch_id()
    return store.append(batch.events, batch.ledger, batch.batch_id, now, batch.generation, rejected=batch.rejected)


def full_scan(spark, roots, store_path: str, now: dt.datetime, mount=None, identity="path", initial_ledger=None) -> ScanBatch:
    """Run and commit one full scan; returns the batch (its events are the rows appended)."""
    store = EventStore(spark, store_path)
    batch = plan_full_scan(spark, roots, store, now, mount, identity, initial_ledger)
    commit(store, batch, now)
    return batch


def rebuild(spark, roots, store_path: str, now: dt.datetime, mount=None, identity="path") -> ScanBatch:
    """Full refresh: a new generation holding every catalogued file's events and ledger rows."""
    store = EventStore(spark, store_path)
    batch = plan_full_scan(spark, roots, store, now, mount, identity, rebuild=True)
    commit(store, batch, now)
    return batch


def plan_poll(
    spark: SparkSession,
    live_roots: Iterable[str],
    store: EventStore,
    now: dt.datetime,
    mount: str | None = None,
    flush: bool = False,
    initial_ledger: DataFrame | None = None,
    identity: str = "path",
) -> ScanBatch:
    """One poll of the live roots' session folders.

    New files are read from line 1, grown files from their offset. Files whose
    size equals the size the ledger recorded are not read at all. Unless ``flush``
    is set, a last line without a line end is held back until it is complete; a
    flush reads every file in scope and takes such a line as it is. ``identity`` must be that
    of the scans of this store. A poll that finds nothing writes nothing.
    """
    roots = [(r, LOG_ROOT) for r in live_roots if r and str(r).strip()]
    files = catalog_files(spark, roots, mount, identity).filter(F.col("dir_name").isNotNull())
    ledger = ledger_by_identity(spark, store.ledger(initial_ledger), roots, identity)
    state = files.join(
        ledger.select("file_id", F.col("processed_lines").alias("__done"), F.col("size_bytes").alias("__seen"), F.lit(True).alias("__known")),
        "file_id",
        "left",
    )
    # One listing snapshot (one row per file) serves the read and the ledger update.
    # A flush also re-reads unchanged files: their last line may have been held back.
    unchanged = F.col("__seen") == F.col("size_bytes")
    changed = materialize(state if flush else state.filter(F.col("__known").isNull() | F.col("__seen").isNull() | ~unchanged))
    lines, stats = _read(spark, changed, mount)
    complete = _usable(stats, flush)
    plan = changed.join(complete, "file_id").select(
        "file_id", "file_key", "file_name", "size_bytes", F.coalesce("__done", F.lit(0)).alias("__done"),
        F.col("__known").isNotNull().alias("__is_known"), "usable",
    )
    todo = materialize(plan.filter(~F.col("__is_known") | (F.col("usable") > F.col("__done"))))
    wanted = lines.join(todo.select("file_id", "__done", "usable"), "file_id").filter(
        (F.col("line_no") > F.col("__done")) & (F.col("line_no") <= F.col("usable"))
    )
    found = _found(wanted)
    events = _stored(found, now)
    new_files = todo.filter(~F.col("__is_known"))
    inserted = _ledger_rows(new_files, complete, events, now, "usable")
    grown = todo.filter(F.col("__is_known")).select("file_id", F.col("usable").alias("line_count"), "size_bytes")
    new_ledger = None if todo.isEmpty() else G.upsert_ledger(ledger, inserted, grown, events, now)
    return ScanBatch(
        store.next_batch_id(), store.generation(), events, _rejected(found), new_ledger, summary=G.poll_summary(events)
    )


def poll(spark, live_roots, store_path: str, now: dt.datetime, mount=None, flush=False, initial_ledger=None, identity="path") -> ScanBatch:
    """Run and commit one poll; returns the batch (its events are the rows appended)."""
    store = EventStore(spark, store_path)
    batch = plan_poll(spark, live_roots, store, now, mount, flush, initial_ledger, identity)
    commit(store, batch, now)
    return batch


def empty_events(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RAIDS)
