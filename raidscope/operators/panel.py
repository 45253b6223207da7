"""The whole analytics panel as one table: every report's rows with the report's name and their place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raidscope.operators import reports as RP
from raidscope.operators.filters import filter_date_range
from raidscope.sources.checkpoint import materialize

PANEL = {
    "report": "string", "position": "bigint", "map_name": "string", "dc_name": "string", "country_code": "string",
    "country_name": "string", "city_code": "string", "raid_count": "bigint", "pct": "double", "pct_label": "string",
    "total": "bigint", "event_ts": "timestamp_ntz", "raid_id": "string", "first_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz", "label": "string",
}
LATEST = {"file_id": "string", "line_no": "bigint", "ip": "string", "map_raw": "string", "dc_code": "string"}

_ORDER = {
    "map_distribution": [F.desc, "raid_count", "map_name"],
    "server_distribution": [F.desc, "raid_count", "dc_name"],
    "country_top8_misc": [F.asc, "rank"],
    "recent_raids": [F.asc, "position"],
}


def _placed(report: str, rows: DataFrame) -> DataFrame:
    """``rows`` with ``report`` and ``position``; reports without an order have one row."""
    position: Column = F.lit(1)
    if report in _ORDER:
        first, *columns = _ORDER[report]
        position = F.row_number().over(Window.orderBy(first(columns[0]), *columns[1:]))
    return rows.withColumns({"position": position.cast("long"), "report": F.lit(report)}).drop("rank")


def stacked(reports: dict[str, DataFrame], columns: dict[str, str] = PANEL) -> DataFrame:
    """All rows of the named reports with the same ``columns``, null where a report lacks one."""
    found = None
    for report, rows in reports.items():
        rows = _placed(report, rows)
        rows = rows.select(*(F.col(c).cast(t).alias(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()))
        found = rows if found is None else found.unionAll(rows)
    return found


def filtered_panel(
    events: DataFrame, aliases: DataFrame, countries: DataFrame, map_days: tuple = (None, None), server_days: tuple = (None, None), timeline=5
) -> DataFrame:
    """Map and server reports with a range of days each (both ends included), and the newest events.

    The events are read once, into counts and times for each day, map and data center. These also
    tell since which day the timeline's events are, so only the newest days are read again for it.
    """
    limit = RP.timeline_limit(timeline)
    daily = materialize(
        events.groupBy("event_date", "map_raw", "dc_name").agg(
            F.count("*").alias("raid_count"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
        )
    )
    days = daily.groupBy("event_date").agg(F.sum("raid_count").alias("n"))
    later = F.sum("n").over(Window.orderBy(F.desc("event_date"))) - F.col("n")
    since = days.withColumn("later", later).filter(F.col("later") < limit).agg(F.min("event_date")).first()[0]
    newest = filter_date_range(events, start=since)
    by_map, by_server = filter_date_range(daily, *map_days), filter_date_range(daily, *server_days)
    servers = RP.server_distribution_from_counts(by_server, countries)
    return stacked(
        {
            "map_distribution": RP.map_distribution_from_rollup(by_map, aliases),
            "server_distribution": servers,
            "country_top8_misc": RP.top_n_with_misc(RP.country_distribution(servers), 8),
            "recent_raids": RP.recent_raids(newest, aliases, countries, limit),
            "map_time_span": RP.time_span_from_bounds(by_map),
            "server_time_span": RP.time_span_from_bounds(by_server),
        }
    )
