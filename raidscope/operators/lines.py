"""Operators on collected log lines ``(file_path, line_no, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidscope.functions.text import file_id


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_path, line_no)``; re-delivered copies count once.

    Rows sharing a file and line number are copies, equal in every column, so a
    distinct over the whole row removes them. It runs as a hash aggregate with a
    map-side partial step, so even a very large group of copies collapses before
    the shuffle.
    """
    return lines.distinct()


def line_counts(lines: DataFrame) -> DataFrame:
    """Per file: distinct line numbers (``line_count``) and the largest one."""
    keys = lines.select("file_path", "line_no").dropDuplicates(["file_path", "line_no"])
    return keys.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("line_count"), F.max("line_no").alias("max_line_no")
    )


def file_offsets(ledger: DataFrame) -> DataFrame:
    """``(file_id, processed_lines)`` per ledger row, the consumed line count."""
    return ledger.select("file_id", F.coalesce("processed_lines", F.lit(0)).alias("processed_lines"))


def lines_after_offset(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lines whose number exceeds their file's consumed count (0 for unknown files).

    Consumed lines are dropped before copies are removed, so only new lines are shuffled for
    that. Each line looks up its file's row in the ledger, so the lines are read once and neither
    shuffled nor sorted for it where Spark can broadcast the offsets.
    """
    named = lines.filter(F.col("file_path").isNotNull()).withColumn("file_id", file_id(F.col("file_path")))
    known = named.join(file_offsets(ledger), "file_id", "left")
    unread = known.filter(F.col("line_no") > F.coalesce("processed_lines", F.lit(0)))
    return dedupe_lines(unread.select("file_path", "line_no", "line"))
