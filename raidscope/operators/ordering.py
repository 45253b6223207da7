"""Row numbering that never funnels a whole group (or table) into one task.

``row_number()`` over a window sends every row of a partition key to one task and
a global order to a single task. Here rows are range-partitioned and sorted, each
task numbers its own slice, and a small table of per-slice counts turns local
numbers into global ones. A group larger than one partition simply spans several
slices, so hot groups are split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raidscope.operators.common import null_safe_on
from raidscope.sources.checkpoint import materialize

_SEG = "__segment"
_SEQ = "__seq"


def count_segments(tagged: DataFrame, group_cols: Sequence[str], *more: Column) -> DataFrame:
    """One row for each segment: its rows ``__n``, their least number ``__first`` and the aggregates ``more``."""
    return tagged.groupBy(*group_cols, _SEG).agg(F.count(F.lit(1)).alias("__n"), F.min(_SEQ).alias("__first"), *more)


def number_segments(
    tagged: DataFrame, group_cols: Sequence[str], name: str, counts: DataFrame | None = None, also: Sequence[str] = ()
) -> DataFrame:
    """Turn per-segment sequence numbers into 1-based positions within each group.

    ``tagged`` must carry ``__segment`` (orderable; segments of a group ordered as
    the rows are) and ``__seq`` (consecutive within a segment, in row order), and
    must be materialized, so both uses below see the same rows.

    With ``counts``, the ``count_segments`` of all rows, ``tagged`` may hold only some of them.
    Segments that ``counts`` lacks are left out, and its columns ``also`` are added.
    """
    group_cols = list(group_cols)
    if counts is None:
        counts = count_segments(tagged, group_cols)
    earlier = Window.partitionBy(*group_cols).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__base", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    joined = tagged.alias("t").join(
        offsets.alias("o"), null_safe_on(tagged.alias("t"), offsets.alias("o"), [*group_cols, _SEG])
    )
    keep = [F.col(f"t.`{c}`") for c in tagged.columns if c not in (_SEG, _SEQ)]
    position = (F.col("o.__base") + F.col(f"t.{_SEQ}") - F.col("o.__first") + 1).cast("long")
    return joined.select(*keep, *[F.col(f"o.`{c}`") for c in also], position.alias(name))


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """``row_number()`` over ``group_cols`` ordered by ``order``, computed without skew.

    The order must be total within each group (no ties), so positions are exact.
    The range-partitioned rows are checkpointed when this is called (one eager
    job), because the per-slice counts and the rows must come from the same run.
    """
    keys = [F.col(c) for c in group_cols] + list(order)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn(_SEG, F.spark_partition_id()).withColumn(_SEQ, F.monotonically_increasing_id())
    return number_segments(materialize(tagged), group_cols, name)
