"""File and folder catalogs of the live (``Log Root``) and archive (``Log Storage``) roots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidscope.functions.names import is_application_log
from raidscope.functions.text import file_id
from raidscope.operators.ordering import number_rows
from raidscope.schemas import LOG_ROOT, LOG_STORAGE

CATALOG_COLUMNS = ["file_id", "file_path", "source", "root", "dir_name", "file_name", "modified_at", "size_bytes"]


def log_file_catalog(files: DataFrame) -> DataFrame:
    """Application logs of a listing, one row per (path, source), with their file id."""
    kept = files.filter(is_application_log(F.col("file_name"))).dropDuplicates(["file_path", "source"])
    return kept.withColumn("file_id", file_id(F.col("file_path"))).select(*CATALOG_COLUMNS)


def _source_rank():
    return F.when(F.col("source") == LOG_ROOT, F.lit(0)).when(F.col("source") == LOG_STORAGE, F.lit(1)).otherwise(2)


def distinct_files(catalog: DataFrame) -> DataFrame:
    """One row per path; a file listed under both roots keeps its ``Log Root`` row.

    An aggregate (partial, then final) picks the winner, so no group is gathered.
    """
    row = F.struct(*[F.col(c) for c in CATALOG_COLUMNS])
    pick = F.struct(_source_rank().alias("r"), F.col("root"))
    return catalog.groupBy("file_path").agg(F.min_by(row, pick).alias("w")).select(
        *[F.col(f"w.{c}").alias(c) for c in CATALOG_COLUMNS]
    )


def relative_path(path_col: str = "file_path", root_col: str = "root"):
    """The path below its root: ``file_path`` without the leading root and ``/``."""
    return F.when(
        F.col(path_col).startswith(F.concat(F.col(root_col), F.lit("/"))),
        F.expr(f"substring({path_col}, length({root_col}) + 2)"),
    ).otherwise(F.col(path_col))


def relative_identity(files: DataFrame) -> DataFrame:
    """Files grouped by path below the root: copies in live and archive roots are one file."""
    with_rel = files.withColumn("rel_path", relative_path())
    newest_key = F.struct(
        F.expr("timestampdiff(MICROSECOND, modified_at, TIMESTAMP_NTZ '1970-01-01 00:00:00')").alias("t"),
        F.col("file_path"),
    )
    return with_rel.groupBy("rel_path").agg(
        F.count(F.lit(1)).alias("path_count"), F.min_by("file_path", newest_key).alias("newest_path")
    )


def directory_summary(dirs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Application logs at any depth below each first-level folder, 0 included."""
    files = catalog.select("root", "dir_name", "file_path").dropDuplicates()
    counts = files.groupBy("root", "dir_name").agg(F.count(F.lit(1)).alias("file_count"))
    return dirs.join(counts, ["root", "dir_name"], "left").select(
        "dir_path", "source", "root", "dir_name", "modified_at", F.coalesce("file_count", F.lit(0)).alias("file_count")
    )


def retention_plan(dirs: DataFrame, keep: int = 5) -> DataFrame:
    """Rank each live root's folders newest first; the first ``keep`` stay, the rest archive.

    Nothing is moved: this is the plan a folder mover would follow.
    """
    if keep < 0:
        raise ValueError("keep must be zero or more")
    live = dirs.filter(F.col("source") == LOG_ROOT).select("dir_path", "root", "dir_name", "modified_at")
    ranked = number_rows(live, [F.col("modified_at").desc(), F.col("dir_name"), F.col("dir_path")], ["root"], "rank")
    action = F.when(F.col("rank") <= keep, F.lit("keep")).otherwise(F.lit("archive"))
    return ranked.select("dir_path", "root", "dir_name", "modified_at", "rank", action.alias("action"))


def _parent(col: str):
    return F.regexp_replace(F.col(col), "/[^/]*$", "")


def storage_roots(dirs: DataFrame) -> DataFrame:
    """Pair each live root with its archive root: the storage root inside it or beside it."""
    live = dirs.filter(F.col("source") == LOG_ROOT).select(F.col("root").alias("live_root")).distinct()
    storage = dirs.filter(F.col("source") == LOG_STORAGE).select(F.col("root").alias("storage_root")).distinct()
    # A storage root lies inside every folder above it.
    parts = F.split("storage_root", "/", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    inside = storage.filter(F.size(parts) > 1).select("storage_root", F.explode(above).alias("live_root"))
    inside = inside.join(live, "live_root").groupBy("live_root").agg(F.min("storage_root").alias("storage_root"))
    siblings = storage.groupBy(_parent("storage_root").alias("parent")).agg(F.min("storage_root").alias("storage_root"))
    beside = live.withColumn("parent", _parent("live_root")).join(siblings, "parent").select("live_root", "storage_root")
    return inside.unionByName(beside).groupBy("live_root").agg(F.min("storage_root").alias("storage_root"))


def archive_targets(plan: DataFrame, dirs: DataFrame, now: dt.datetime) -> DataFrame:
    """Destination in the archive root of every folder the plan archives.

    ``<storage>/<name>``, or ``<storage>/<name>_yyyyMMdd_HHmmss`` when the name is
    already taken there; null when the live root has no known archive root.
    """
    archived = plan.filter(F.col("action") == "archive").select("dir_path", F.col("root").alias("live_root"), "dir_name")
    with_storage = archived.join(storage_roots(dirs), "live_root", "left")
    taken = dirs.filter(F.col("source") == LOG_STORAGE).select(
        F.col("root").alias("storage_root"), F.col("dir_name").alias("taken_name"), F.lit(True).alias("taken")
    ).dropDuplicates(["storage_root", "taken_name"])
    joined = with_storage.join(
        taken,
        (with_storage["storage_root"] == taken["storage_root"]) & (with_storage["dir_name"] == taken["taken_name"]),
        "left",
    )
    suffix = now.strftime("_%Y%m%d_%H%M%S")
    base = F.concat(with_storage["storage_root"], F.lit("/"), F.col("dir_name"))
    target = F.when(with_storage["storage_root"].isNull(), F.lit(None).cast("string")).when(
        F.col("taken").isNotNull(), F.concat(base, F.lit(suffix))
    ).otherwise(base)
    return joined.select("dir_path", target.alias("target"))


def latest_directory(dirs: DataFrame) -> DataFrame:
    """The newest first-level folder of each root (ties: smaller name)."""
    key = F.struct(
        F.expr("timestampdiff(MICROSECOND, modified_at, TIMESTAMP_NTZ '1970-01-01 00:00:00')").alias("t"),
        F.col("dir_name"),
        F.col("dir_path"),
    )
    row = F.struct("dir_name", "dir_path", "modified_at")
    return dirs.groupBy("root").agg(F.min_by(row, key).alias("w")).select(
        "root", "w.dir_name", "w.dir_path", "w.modified_at"
    )


def newest_files_first(files: DataFrame) -> DataFrame:
    """Files across all roots numbered newest first (ties: smaller path)."""
    ordered = number_rows(
        files.select("file_path", "modified_at"), [F.col("modified_at").desc(), F.col("file_path")], [], "position"
    )
    return ordered.select("file_path", "position", "modified_at")


def newest_folders_first(dirs: DataFrame) -> DataFrame:
    """Folders numbered newest first within each root (ties: smaller path)."""
    ordered = number_rows(
        dirs.select("dir_path", "root", "modified_at"),
        [F.col("modified_at").desc(), F.col("dir_path")],
        ["root"],
        "position",
    )
    return ordered.select("dir_path", "root", "position", "modified_at")
