"""Data-center name parts: ``DE-FRM`` is country ``DE`` and city ``FRM``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from raidscope.functions.text import trim_unicode

UNKNOWN = "Unknown"


def _part(dc_name: Column, index: int) -> Column:
    parts = F.split(dc_name, "-", -1)
    return F.upper(trim_unicode(F.coalesce(F.get(parts, index), F.lit(""))))


def country_code(dc_name: Column) -> Column:
    """First ``-`` part, trimmed and upper-cased; ``Unknown`` without a ``-``."""
    return F.when(F.instr(dc_name, "-") > 0, _part(dc_name, 0)).otherwise(F.lit(UNKNOWN))


def city_code(dc_name: Column) -> Column:
    """Second ``-`` part, trimmed and upper-cased; ``Unknown`` without a ``-``."""
    return F.when(F.instr(dc_name, "-") > 0, _part(dc_name, 1)).otherwise(F.lit(UNKNOWN))
