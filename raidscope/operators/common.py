"""Shared plan helpers: lookups held here, shares and null-safe joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raidscope.functions.labels import pct_label, share_pct

# Largest lookup held here that is shipped to every task as a broadcast.
MAX_BROADCAST_ROWS = 100_000


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def with_share(counts: DataFrame, count_col: str = "raid_count") -> DataFrame:
    """Add ``total``, ``pct`` and ``pct_label`` to already aggregated rows.

    The unpartitioned window only ever sees one row per report group.
    """
    total = F.sum(count_col).over(Window.partitionBy()).cast("long")
    return (
        counts.withColumn("total", total)
        .withColumn("pct", share_pct(count_col, "total"))
        .withColumn("pct_label", pct_label(count_col, "total"))
    )


def newest_event_order() -> list[Column]:
    """Event order used by every 'latest' report: time, then file id, then line, all descending."""
    return [F.col("event_ts").desc(), F.col("file_id").desc(), F.col("line_no").desc()]


def local_lookup(spark, rows: list, schema: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A lookup frame built from rows held here; its size is known, so no count is needed."""
    df = spark.createDataFrame(rows, schema)
    return F.broadcast(df) if len(rows) <= max_rows else df
