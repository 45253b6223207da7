"""Catalogs of the log roots: files at any depth and first-level folders.

Roots are logical paths such as ``/mnt/fleet/pc-01/Game Logs``. When the
collection lives under another folder, ``mount`` names it: files are read at
``<mount><path>`` but recorded under their logical path, so ids and ledgers stay
valid when the collection moves.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidscope.operators.common import local_lookup
from raidscope.schemas import FILES
from raidscope.sources import fs


def physical(path: str, mount: str | None) -> str:
    return f"{mount.rstrip('/')}{path}" if mount else path


def logical_path(col: F.Column, mount: str | None) -> F.Column:
    """Strip the ``file:`` scheme and the mount folder from a listed path."""
    plain = F.regexp_replace(col, r"^file:(?://)?(?=/)", "")
    if not mount:
        return plain
    prefix = mount.rstrip("/")
    return F.when(plain.startswith(prefix + "/"), plain.substr(F.lit(len(prefix) + 1), F.length(plain))).otherwise(plain)


def discover_files(spark: SparkSession, roots: Iterable[tuple[str, str]], mount: str | None = None) -> DataFrame:
    """Every ``*.log`` file below each ``(root, source)``, recursively; missing roots give nothing.

    One listing job covers all roots. A file below several roots (an archive root
    nested in a live root) gets one row per root: each file's ancestor folders are
    joined to the small table of roots.
    """
    roots = [(r.rstrip("/") or "/", s) for r, s in roots if r and r.strip()]
    if not roots:
        raise ValueError("at least one root is required")
    present = sorted({physical(r, mount) for r, _ in roots if fs.exists(spark, physical(r, mount))})
    if not present:
        return spark.createDataFrame([], FILES)
    fs.list_in_few_tasks(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[lL][oO][gG]")
        .load([fs.glob_escape(p) for p in present])
        .select(
            logical_path(F.col("path"), mount).alias("file_path"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            F.col("length").cast("long").alias("size_bytes"),
        )
        .dropDuplicates(["file_path"])
    )
    parts = F.split(F.col("file_path"), "/", -1)
    ancestors = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    with_ancestors = listing.withColumn("root", F.explode(ancestors))
    root_table = local_lookup(spark, roots, "root string, source string")
    matched = with_ancestors.join(root_table, "root")
    rel = F.expr("substring(file_path, length(root) + 2)")
    dir_name = F.when(F.instr(rel, "/") > 0, F.substring_index(rel, "/", 1))
    return matched.select(
        "file_path",
        "source",
        "root",
        dir_name.alias("dir_name"),
        F.substring_index("file_path", "/", -1).alias("file_name"),
        "modified_at",
        "size_bytes",
    )


def list_dirs(spark: SparkSession, roots: Iterable[tuple[str, str]], mount: str | None = None) -> DataFrame:
    """First-level folders of each root with their modification time (one listing per root)."""
    rows = []
    for root, source in roots:
        if not root or not root.strip():
            continue
        root = root.rstrip("/") or "/"
        for st in fs.list_dir(spark, physical(root, mount)):
            if st.is_dir:
                rows.append((f"{root}/{st.name}", source, root, st.name, st.modified_ms))
    listed = spark.createDataFrame(rows, "dir_path string, source string, root string, dir_name string, ms long")
    # Same wall-clock conversion as the file listing: epoch time in the session time zone.
    modified = F.timestamp_millis("ms").cast("timestamp_ntz")
    return listed.select("dir_path", "source", "root", "dir_name", modified.alias("modified_at"))
