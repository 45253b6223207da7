"""Display labels computed in exact integer arithmetic (round half up, '.' decimal mark)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_pct(count: str, total: str) -> Column:
    """``count * 100 / total`` as a double, 0 when the total is 0."""
    return F.when(F.col(total) > 0, F.col(count).cast("double") * 100.0 / F.col(total).cast("double")).otherwise(
        F.lit(0.0)
    )


def pct_label(count: str, total: str) -> Column:
    """Share rounded half up to one decimal: 15 of 16 is ``93.8%``, 1 of 16 ``6.3%``."""
    tenths = F.expr(f"CASE WHEN {total} > 0 THEN ({count} * 2000 + {total}) div ({total} * 2) ELSE 0 END")
    return F.concat(
        (tenths / 10).cast("long").cast("string"), F.lit("."), (tenths % 10).cast("string"), F.lit("%")
    )


def size_label(size_bytes: str) -> Column:
    """Kilobytes rounded half up to two decimals: 1536 bytes is ``1.50 KB``."""
    hundredths = F.expr(f"({size_bytes} * 200 + 1024) div 2048")
    return F.concat(
        (hundredths / 100).cast("long").cast("string"),
        F.lit("."),
        F.lpad((hundredths % 100).cast("string"), 2, "0"),
        F.lit(" KB"),
    )
