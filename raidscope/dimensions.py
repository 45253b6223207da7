"""Lookup tables shipped with the library; callers may pass their own instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raidscope.schemas import ALIASES

# Default raw map value -> display name pairs; matched ignoring case.
DEFAULT_MAP_ALIASES = [
    ("bigmap", "Customs"),
    ("RezervBase", "Reserve"),
    ("factory4_day", "Factory"),
    ("factory4_night", "Factory"),
    ("Sandbox", "Ground Zero"),
    ("Sandbox_high", "Ground Zero"),
    ("laboratory", "Labs"),
]


def default_map_aliases(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_MAP_ALIASES, ALIASES)
