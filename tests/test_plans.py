"""Plan shape: no Python in the query path, broadcast lookups, pushed filters, pruned partitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from raidscope.operators import reports as RP
from raidscope.plans import catalog, ledger, parsing, reports
from raidscope.sources.store import EventStore
from raidscope.operators.lines import lines_after_offset
from raidscope.operators.raids import stored_events
from raidscope.operators.filters import filter_date_range
from raidscope.sources.tables import read_table
from tests.helpers import H

JOBS = [
    reports.map_distribution, reports.server_distribution, reports.country_top8_misc, reports.recent_raids,
    reports.raid_summary, reports.distinct_raids_per_map_approx, parsing.file_item_counts, parsing.lines_after_offset,
    catalog.directory_summary, catalog.distinct_files_across_roots, ledger.ledger_reconciliation, ledger.scan_summary,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def _map_report_from_lines(spark, small_dir):
    events = stored_events(read_table(spark, small_dir, "log_lines"), dt.datetime(2026, 1, 1))
    return RP.map_distribution(events, read_table(spark, small_dir, "map_aliases"))


def test_lookups_are_broadcast_and_filters_pushed(spark, small_dir):
    text = plan_text(_map_report_from_lines(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "StringContains(line,Ip:)" in text and "StringContains(line,Profileid:)" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_only_needed_fields_are_parsed(spark, small_dir):
    text = plan_text(_map_report_from_lines(spark, small_dir))
    assert "Location: " in text and "shortId: " not in text and "Sid: " not in text


def test_store_date_filter_prunes_partitions(spark, small_dir, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    events = stored_events(read_table(spark, small_dir, "log_lines"), dt.datetime(2026, 1, 1))
    store.append(events, None, 1, dt.datetime(2026, 1, 1))
    ranged = filter_date_range(store.events(), dt.date(2025, 10, 1), dt.date(2025, 10, 31))
    scan = [line for line in plan_text(ranged).splitlines() if "FileScan" in line or "Scan parquet" in line][0]
    assert "PartitionFilters" in scan and "event_date" in scan and "batch_id" in scan
    assert ranged.count() == events.filter(F.col("event_date").between(dt.date(2025, 10, 1), dt.date(2025, 10, 31))).count()


def test_reports_share_one_parsed_table(spark, small_dir):
    first = parsing.events_from_table(spark, small_dir)
    second = parsing.events_from_table(spark, small_dir)
    assert first.inputFiles() == second.inputFiles()
    assert first.count() == stored_events(read_table(spark, small_dir, "log_lines"), dt.datetime(2026, 1, 1)).count()


def test_parsed_table_follows_a_changed_source(spark, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    line = H + "'Profileid: p, Ip: 1.2.3.4, Location: bigmap, shortId: AAAAAA'"  # a made-up raid line
    first = spark.createDataFrame([("/r/s/a application.log", 1, line)], "file_path string, line_no long, line string")
    first.toPandas().to_parquet(folder / "log_lines.parquet")
    assert parsing.events_from_table(spark, str(folder)).count() == 1
    more = [("/r/s/a application.log", i, line) for i in range(1, 4)]
    spark.createDataFrame(more, "file_path string, line_no long, line string").toPandas().to_parquet(folder / "log_lines.parquet")
    assert parsing.events_from_table(spark, str(folder)).count() == 3
    assert parsing.line_counts(spark, str(folder)).first().line_count == 3


DATED_JOBS = [
    reports.raids_in_date_range, reports.raids_last_days, reports.raids_by_preset,
    reports.map_distribution_last_days, reports.server_distribution_date_range,
]


@pytest.mark.parametrize("job", DATED_JOBS, ids=[j.__name__ for j in DATED_JOBS])
def test_date_filters_prune_the_parsed_table(spark, small_dir, job):
    scans = [line for line in plan_text(job(spark, small_dir)).splitlines() if "FileScan" in line and "PartitionFilters: [isnotnull(timed" in line]
    assert any("GreaterThanOrEqual(event_day" in line for line in scans)


def test_only_unread_lines_lose_their_copies(spark):
    lines = spark.createDataFrame(
        [("/r/a", 1, "x"), ("/r/a", 2, "y"), ("/r/a", 2, "y"), ("/r/b", 1, "z")], "file_path string, line_no long, line string"
    )
    known = spark.sql("SELECT md5('/r/a') AS file_id, 1L AS processed_lines")
    assert sorted(map(tuple, lines_after_offset(lines, known).collect())) == [("/r/a", 2, "y"), ("/r/b", 1, "z")]


def test_offsets_are_looked_up_in_one_pass_over_the_lines(spark, small_dir, capsys):
    parsing.lines_after_offset(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet") == 2 and "BroadcastHashJoin" in plan
