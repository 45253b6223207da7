"""Reports over stored raid events.

Every report aggregates first (partial, then final hash aggregation) and applies
lookups, shares and ranks to the aggregated rows only. Windows without a
partition key appear only after aggregation, where they see one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidscope.operators.common import newest_event_order, with_share
from raidscope.operators.filters import filter_date_range
from raidscope.operators.lookups import with_country_name, with_location, with_map_name

SHARE_COLUMNS = ["raid_count", "pct", "pct_label", "total"]


def raw_map_counts(raids: DataFrame) -> DataFrame:
    """Events per raw map value, case-sensitive, ``''`` included; largest first."""
    counts = raids.filter(F.col("map_raw").isNotNull()).groupBy("map_raw").agg(F.count(F.lit(1)).alias("raid_count"))
    return counts.orderBy(F.col("raid_count").desc(), F.col("map_raw"))


def map_distribution(raids: DataFrame, aliases: DataFrame, start=None, end=None) -> DataFrame:
    """Events per display map name with share and total; largest first.

    Raw values are counted first, then aliased and merged case-sensitively.
    """
    ranged = filter_date_range(raids, start, end)
    raw = ranged.groupBy("map_raw").agg(F.count(F.lit(1)).alias("raid_count"))
    merged = with_map_name(raw, aliases).groupBy("map_name").agg(F.sum("raid_count").cast("long").alias("raid_count"))
    return (
        with_share(merged)
        .select("map_name", *SHARE_COLUMNS)
        .orderBy(F.col("raid_count").desc(), F.col("map_name"))
    )


def server_distribution(raids: DataFrame, countries: DataFrame, start=None, end=None) -> DataFrame:
    """Events per data-center name with country, city and share; blank names left out."""
    ranged = filter_date_range(raids, start, end).filter(F.col("dc_name").isNotNull() & (F.col("dc_name") != ""))
    counts = ranged.groupBy("dc_name").agg(F.count(F.lit(1)).alias("raid_count"))
    located = with_country_name(with_location(counts), countries)
    return (
        with_share(located)
        .select("dc_name", "country_code", "country_name", "city_code", *SHARE_COLUMNS)
        .orderBy(F.col("raid_count").desc(), F.col("dc_name"))
    )


def country_counts(servers: DataFrame) -> DataFrame:
    """The data-center report rolled up by country name, unordered."""
    return servers.groupBy("country_name").agg(F.sum("raid_count").cast("long").alias("raid_count"))


def country_distribution(servers: DataFrame) -> DataFrame:
    """The data-center report rolled up by country name; largest first."""
    return country_counts(servers).orderBy(F.col("raid_count").desc(), F.col("country_name"))


def top_n_with_misc(counts: DataFrame, n: int = 8, name_col: str = "country_name") -> DataFrame:
    """The ``n`` largest rows ranked 1..n, then one ``Misc`` row (rank n+1) summing the rest.

    ``Misc`` appears only when the rest sums above 0.
    """
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("raid_count").desc(), F.col(name_col))).cast("long"),
    )
    bucket = F.least(F.col("rank"), F.lit(n + 1)).cast("long")
    label = F.when(F.col("rank") > n, F.lit("Misc")).otherwise(F.col(name_col))
    grouped = ranked.groupBy(bucket.alias("rank"), label.alias(name_col)).agg(
        F.sum("raid_count").cast("long").alias("raid_count")
    )
    return (
        grouped.filter((F.col("rank") <= n) | (F.col("raid_count") > 0))
        .select("rank", name_col, "raid_count")
        .orderBy("rank")
    )


def time_span(raids: DataFrame) -> DataFrame:
    """Earliest and latest event time and the date label; always one row."""
    span = raids.agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    d1 = F.date_format("first_ts", "yyyy-MM-dd")
    d2 = F.date_format("last_ts", "yyyy-MM-dd")
    label = (
        F.when(F.col("first_ts").isNull(), F.lit("Date Range: No data"))
        .when(d1 == d2, F.concat(F.lit("Date: "), d1))
        .otherwise(F.concat(F.lit("Date Range: "), d1, F.lit(" to "), d2))
    )
    return span.select("first_ts", "last_ts", label.alias("label"))


LATEST_COLUMNS = ["file_id", "line_no", "event_ts", "ip", "map_raw", "raid_id", "dc_name", "dc_code"]


def latest_raid(raids: DataFrame) -> DataFrame:
    """The newest event (ties: larger file id, then larger line); no row when empty.

    A top-1 sort, which Spark runs as a per-task top-k plus a final merge.
    """
    return raids.orderBy(*newest_event_order()).limit(1).select(*LATEST_COLUMNS)


def _latest_struct(raids: DataFrame) -> DataFrame:
    """Exactly one row holding the newest event as a struct (null when there is none)."""
    order_key = F.struct("event_ts", "file_id", "line_no")
    payload = F.struct(*LATEST_COLUMNS)
    return raids.agg(F.max_by(payload, order_key).alias("r"))


def _described(one: DataFrame, aliases: DataFrame, countries: DataFrame) -> DataFrame:
    """Map, country, city and location text of the newest event."""
    flat = one.select(*[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS])
    named = with_country_name(with_location(with_map_name(flat, aliases)), countries)
    location = F.when(F.col("city_code") == "", F.col("country_name")).otherwise(
        F.concat(F.col("country_name"), F.lit(", "), F.col("city_code"))
    )
    return named.withColumn("location", location)


def raid_summary(raids: DataFrame, aliases: DataFrame, countries: DataFrame) -> DataFrame:
    """One sentence about the newest raid; ``No raid data available`` when empty."""
    described = _described(_latest_struct(raids), aliases, countries)
    sentence = F.concat(
        F.lit("Last raid ("),
        F.col("raid_id"),
        F.lit(") on "),
        F.col("map_name"),
        F.lit(" at "),
        F.date_format("event_ts", "yyyy-MM-dd HH:mm"),
        F.lit(" played on "),
        F.col("location"),
        F.lit(" ("),
        F.col("ip"),
        F.lit(")"),
    )
    summary = F.when(F.col("file_id").isNull(), F.lit("No raid data available")).otherwise(sentence)
    return described.select(summary.alias("summary"))


def raid_card(raids: DataFrame, aliases: DataFrame, countries: DataFrame) -> DataFrame:
    """The newest raid as map, ``<location> • <ip>`` and time; placeholders when empty."""
    described = _described(_latest_struct(raids), aliases, countries)
    empty = F.col("file_id").isNull()
    return described.select(
        F.when(empty, F.lit("No raid data")).otherwise(F.col("map_name")).alias("map_name"),
        F.when(empty, F.lit("")).otherwise(F.concat(F.col("location"), F.lit(" • "), F.col("ip"))).alias("details"),
        F.when(empty, F.lit("")).otherwise(F.date_format("event_ts", "yyyy-MM-dd HH:mm")).alias("played_at"),
    )


def timeline_limit(n) -> int:
    """A missing, non-numeric, zero or negative row count means 5."""
    try:
        value = int(str(n).strip())
    except (TypeError, ValueError):
        return 5
    return value if value > 0 else 5


def recent_raids(raids: DataFrame, aliases: DataFrame, countries: DataFrame, n=5) -> DataFrame:
    """The newest ``n`` events with map, country and city names; position 1 is the newest."""
    limit = timeline_limit(n)
    top = raids.orderBy(*newest_event_order()).limit(limit)
    named = with_country_name(with_location(with_map_name(top, aliases)), countries)
    position = F.row_number().over(Window.orderBy(*newest_event_order())).cast("long")
    return named.select(
        position.alias("position"), "event_ts", "map_name", "country_name", "city_code", "raid_id"
    ).orderBy("position")


def raid_id_reuse(raids: DataFrame) -> DataFrame:
    """Raid ids seen in two or more events, with their file count and time span."""
    named = raids.filter(F.col("raid_id") != "")
    stats = named.groupBy("raid_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.countDistinct("file_id").alias("file_count"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return stats.filter(F.col("event_count") >= 2).select(
        "raid_id", "event_count", F.col("file_count").cast("long"), "first_ts", "last_ts"
    )


def daily_rollup(raids: DataFrame) -> DataFrame:
    """Event counts per (day, raw map, data center): a compact table for filtered reports."""
    return raids.groupBy("event_date", "map_raw", "dc_name").agg(F.count(F.lit(1)).alias("raid_count"))


def map_distribution_from_rollup(rollup: DataFrame, aliases: DataFrame, start=None, end=None) -> DataFrame:
    """The map report computed from the daily rollup instead of the events."""
    ranged = filter_date_range(rollup, start, end)
    raw = ranged.groupBy("map_raw").agg(F.sum("raid_count").cast("long").alias("raid_count"))
    merged = with_map_name(raw, aliases).groupBy("map_name").agg(F.sum("raid_count").cast("long").alias("raid_count"))
    return with_share(merged).select("map_name", *SHARE_COLUMNS).orderBy(F.col("raid_count").desc(), "map_name")


def distinct_raids_per_map(raids: DataFrame, aliases: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct raid ids per display map name.

    A mergeable HyperLogLog sketch is built per raw map value, so the alias join
    sees one row per raw value; sketches of merged names are unioned.
    """
    named = raids.filter(F.col("raid_id") != "")
    sketches = named.groupBy("map_raw").agg(F.hll_sketch_agg("raid_id", lg_config_k).alias("sketch"))
    merged = with_map_name(sketches, aliases).groupBy("map_name").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("map_name", F.hll_sketch_estimate("sketch").cast("double").alias("raid_estimate"))


def server_distribution_from_counts(counts: DataFrame, countries: DataFrame) -> DataFrame:
    """The data-center report from pre-aggregated ``(dc_name, raid_count)`` rows."""
    kept = counts.filter(F.col("dc_name").isNotNull() & (F.col("dc_name") != ""))
    summed = kept.groupBy("dc_name").agg(F.sum("raid_count").cast("long").alias("raid_count"))
    located = with_country_name(with_location(summed), countries)
    return (
        with_share(located)
        .select("dc_name", "country_code", "country_name", "city_code", *SHARE_COLUMNS)
        .orderBy(F.col("raid_count").desc(), F.col("dc_name"))
    )


def time_span_from_bounds(bounds: DataFrame) -> DataFrame:
    """``time_span`` from rows of ``(first_ts, last_ts)``; one row, ``No data`` when empty."""
    return time_span(bounds.select(F.col("first_ts").alias("event_ts")).unionByName(bounds.select(F.col("last_ts").alias("event_ts"))))


def daily_raid_counts(raids: DataFrame, start=None, end=None) -> DataFrame:
    """Events per calendar day with a running total, oldest day first.

    The running total is a window over the per-day rows only (one row per day).
    """
    per_day = filter_date_range(raids, start, end).groupBy("event_date").agg(F.count(F.lit(1)).alias("raid_count"))
    running = F.sum("raid_count").over(Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0))
    return per_day.withColumn("running_count", running.cast("long")).orderBy("event_date")


def map_country_matrix(raids: DataFrame, aliases: DataFrame, countries: DataFrame, start=None, end=None) -> DataFrame:
    """Events per (display map, server country); a blank data center counts as ``Unknown``.

    Counted per raw (map, data center) pair first, so both lookups see aggregated rows.
    """
    pairs = filter_date_range(raids, start, end).groupBy("map_raw", "dc_name").agg(F.count(F.lit(1)).alias("n"))
    named = with_country_name(with_location(with_map_name(pairs, aliases)), countries)
    matrix = named.groupBy("map_name", "country_name").agg(F.sum("n").cast("long").alias("raid_count"))
    return matrix.orderBy(F.col("raid_count").desc(), "map_name", "country_name")
