"""Map display names and data-center countries, as joins to small lookup tables.

Both lookups ignore case. They are applied after aggregation wherever a report
allows it, so the join sees one row per distinct value, not one per event. Spark broadcasts
a lookup if its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidscope.functions.location import UNKNOWN, city_code, country_code
from raidscope.functions.text import trim_unicode


def with_map_name(df: DataFrame, aliases: DataFrame, raw_col: str = "map_raw") -> DataFrame:
    """Add ``map_name``: ``Unknown`` for blank, the alias on a case-insensitive hit, else the raw value."""
    lookup = aliases.select(F.lower("map_raw").alias("__alias_key"), F.col("map_name").alias("__alias_name"))
    joined = df.join(lookup, F.lower(df[raw_col]) == lookup["__alias_key"], "left")
    raw = F.col(raw_col)
    name = (
        F.when(raw.isNull() | (trim_unicode(raw) == ""), F.lit(UNKNOWN))
        .when(F.col("__alias_name").isNotNull(), F.col("__alias_name"))
        .otherwise(raw)
    )
    return joined.withColumn("map_name", name).drop("__alias_key", "__alias_name")


def map_display_names(events: DataFrame, aliases: DataFrame) -> DataFrame:
    raws = events.select("map_raw").distinct()
    return with_map_name(raws, aliases).select("map_raw", "map_name")


def map_display_name_list(aliases: DataFrame) -> DataFrame:
    """Every display name the lookup can produce, plus ``Unknown``."""
    spark = aliases.sparkSession
    unknown = spark.createDataFrame([(UNKNOWN,)], "map_name string")
    return aliases.select("map_name").unionByName(unknown).distinct()


def with_location(df: DataFrame, dc_col: str = "dc_name") -> DataFrame:
    """Add ``country_code`` and ``city_code`` from the data-center name."""
    dc = F.col(dc_col)
    return df.withColumn("country_code", country_code(dc)).withColumn("city_code", city_code(dc))


def with_country_name(df: DataFrame, countries: DataFrame, code_col: str = "country_code") -> DataFrame:
    """Add ``country_name``: ``Unknown`` for blank or unknown codes, the name on a hit, else the code."""
    lookup = countries.select(F.upper("country_code").alias("__cc_key"), F.col("country_name").alias("__cc_name"))
    joined = df.join(lookup, F.upper(df[code_col]) == lookup["__cc_key"], "left")
    code = F.col(code_col)
    name = (
        F.when(code.isNull() | (trim_unicode(code) == "") | (code == UNKNOWN), F.lit(UNKNOWN))
        .when(F.col("__cc_name").isNotNull(), F.col("__cc_name"))
        .otherwise(code)
    )
    return joined.withColumn("country_name", name).drop("__cc_key", "__cc_name")


def datacenter_names(events: DataFrame) -> DataFrame:
    return events.select("dc_name").filter(F.col("dc_name") != "").distinct()


def datacenter_location(events: DataFrame) -> DataFrame:
    return with_location(datacenter_names(events)).select("dc_name", "country_code", "city_code")


def datacenter_countries(events: DataFrame, countries: DataFrame) -> DataFrame:
    codes = datacenter_location(events).select("country_code").distinct()
    return with_country_name(codes, countries).select("country_code", "country_name")


def server_labels(events: DataFrame, countries: DataFrame) -> DataFrame:
    """``Germany (FRM)`` per data-center name; ``Unknown`` when the name has no country part."""
    labelled = with_server_label(datacenter_names(events), countries)
    return labelled.select("dc_name", F.col("server_label").alias("label"))


def with_server_label(df: DataFrame, countries: DataFrame, dc_col: str = "dc_name") -> DataFrame:
    """Add ``server_label`` (``Germany (FRM)``; ``Unknown`` without a country part) to any frame."""
    located = with_country_name(with_location(df, dc_col), countries)
    label = F.when(F.col("country_code") == UNKNOWN, F.lit(UNKNOWN)).otherwise(
        F.concat(F.col("country_name"), F.lit(" ("), F.col("city_code"), F.lit(")"))
    )
    return located.withColumn("server_label", label)
