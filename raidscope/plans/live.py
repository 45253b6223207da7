"""Streaming report jobs over the collected ``log_lines`` table read as a stream.

Each job runs its stream until everything available is processed, then returns
the newest report snapshot. Outputs and stream checkpoints go to new folders
inside the session's shared checkpoint folder unless given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from raidscope.operators.panel import LATEST, PANEL, stacked
from raidscope.plans.parsing import REPORT_NOW
from raidscope.sources.checkpoint import work_folder
from raidscope.sources.tables import read_table
from raidscope.streaming import live as LV


def _run(query) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_map_counts(spark: SparkSession, base_dir: str, out: str | None = None, now: dt.datetime = REPORT_NOW) -> DataFrame:
    out = out or work_folder(spark, "live")
    lines = LV.line_stream(spark, base_dir)
    _run(LV.stream_map_counts(lines, read_table(spark, base_dir, "map_aliases"), out, f"{out}/_checkpoint_map_counts", now))
    return LV.latest_snapshot(spark, out, "map_counts").select("map_name", "raid_count")


def stream_latest_raid(spark: SparkSession, base_dir: str, out: str | None = None, now: dt.datetime = REPORT_NOW) -> DataFrame:
    out = out or work_folder(spark, "live")
    _run(LV.stream_latest_raid(LV.line_stream(spark, base_dir), out, f"{out}/_checkpoint_latest_raid", now))
    return LV.latest_snapshot(spark, out, "latest_raid")


LIVE_REPORTS = ["latest_raid", "map_distribution", "server_distribution", "country_top8_misc", "recent_raids", "time_span"]


def live_report_snapshots(spark: SparkSession, base_dir: str, out: str | None = None, now: dt.datetime = REPORT_NOW) -> DataFrame:
    """Runs the live reports and returns all of them, as one micro-batch left them."""
    out = out or work_folder(spark, "live")
    live_reports_stream(spark, base_dir, out, now)
    return stacked(LV.latest_snapshots(spark, out, LIVE_REPORTS), PANEL | LATEST)


def live_reports_stream(spark: SparkSession, base_dir: str, out: str | None = None, now: dt.datetime = REPORT_NOW) -> DataFrame:
    """Runs the live reports and returns the current map report; the others sit beside it in ``out``."""
    out = out or work_folder(spark, "live")
    query = LV.live_reports(
        LV.line_stream(spark, base_dir),
        read_table(spark, base_dir, "map_aliases"),
        read_table(spark, base_dir, "country_codes"),
        out,
        f"{out}/_checkpoint_reports",
        now,
    )
    _run(query)
    return LV.latest_snapshot(spark, out, "map_distribution")
