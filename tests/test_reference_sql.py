"""Every job that can be stated in SQL is compared with its reference query (DuckDB)."""

import datetime as dt
import math
import os

import duckdb
import pytest

from raidscope.plans import catalog, ledger, parsing, reports

PAIRS = [
    (catalog.log_file_catalog, catalog.LOG_FILE_CATALOG_SQL),
    (catalog.distinct_files_across_roots, catalog.DISTINCT_FILES_SQL),
    (catalog.relative_file_identity, catalog.RELATIVE_FILE_IDENTITY_SQL),
    (catalog.directory_summary, catalog.DIRECTORY_SUMMARY_SQL),
    (catalog.retention_plan, catalog.RETENTION_PLAN_SQL),
    (catalog.archive_targets, catalog.ARCHIVE_TARGETS_SQL),
    (catalog.latest_directory, catalog.LATEST_DIRECTORY_SQL),
    (catalog.newest_files_first, catalog.NEWEST_FILES_FIRST_SQL),
    (catalog.newest_folders_first, catalog.NEWEST_FOLDERS_FIRST_SQL),
    (parsing.line_counts, parsing.LINE_COUNTS_SQL),
    (parsing.dedupe_delivered_lines, parsing.DISTINCT_LINES_SQL),
    (parsing.raid_line_filter, parsing.RAID_LINES_SQL),
    (parsing.extract_message_fields, parsing.EXTRACTED_FIELDS_SQL),
    (parsing.line_event_time, parsing.LINE_TIMES_SQL),
    (parsing.play_time, parsing.PLAY_TIME_SQL),
    (parsing.sid_datacenter, parsing.SID_DATACENTER_SQL),
    (parsing.parse_raid_lines, parsing.PARSED_RAIDS_SQL),
    (parsing.raid_defaults, parsing.STORED_EVENTS_SQL),
    (parsing.rejected_line_quarantine, parsing.REJECTED_LINES_SQL),
    (parsing.imputed_timestamp_rows, parsing.IMPUTED_TIMESTAMPS_SQL),
    (parsing.format_drift_by_version, parsing.FORMAT_DRIFT_SQL),
    (parsing.lines_after_offset, parsing.LINES_AFTER_OFFSET_SQL),
    (parsing.file_item_counts, parsing.FILE_ITEM_COUNTS_SQL),
    (reports.map_distribution, reports.MAP_DISTRIBUTION_SQL),
    (reports.map_distribution_last_days, reports.MAP_DISTRIBUTION_LAST_30_DAYS_SQL),
    (reports.server_distribution, reports.SERVER_DISTRIBUTION_SQL),
    (reports.server_distribution_date_range, reports.SERVER_DISTRIBUTION_NOVEMBER_2025_SQL),
    (reports.country_distribution, reports.COUNTRY_DISTRIBUTION_SQL),
    (reports.country_top8_misc, reports.COUNTRY_TOP8_MISC_SQL),
    (reports.latest_raid, reports.LATEST_RAID_SQL),
    (reports.recent_raids, reports.RECENT_RAIDS_SQL),
    (reports.time_span, reports.TIME_SPAN_SQL),
    (reports.raw_map_counts, reports.RAW_MAP_COUNTS_SQL),
    (reports.raid_id_reuse, reports.RAID_ID_REUSE_SQL),
    (reports.raids_played, reports.RAIDS_PLAYED_SQL),
    (reports.daily_raid_rollup, reports.DAILY_RAID_ROLLUP_SQL),
    (reports.map_display_names, reports.MAP_DISPLAY_NAMES_SQL),
    (reports.map_display_name_list, reports.MAP_DISPLAY_NAME_LIST_SQL),
    (reports.datacenter_location, reports.DATACENTER_LOCATION_SQL),
    (reports.datacenter_countries, reports.DATACENTER_COUNTRIES_SQL),
    (reports.server_labels, reports.SERVER_LABELS_SQL),
    (reports.raids_in_date_range, reports.RAIDS_IN_OCTOBER_2025_SQL),
    (reports.raids_last_days, reports.RAIDS_LAST_7_DAYS_SQL),
    (reports.raids_by_preset, reports.RAIDS_LAST_90_DAYS_PRESET_SQL),
    (reports.raid_summary, reports.RAID_SUMMARY_SQL),
    (reports.raid_card, reports.RAID_CARD_SQL),
    (reports.daily_raid_counts, reports.DAILY_RAID_COUNTS_SQL),
    (reports.map_country_matrix, reports.MAP_COUNTRY_MATRIX_SQL),
    (ledger.ledger_after_poll, ledger.LEDGER_AFTER_POLL_SQL),
    (ledger.unprocessed_files, ledger.UNPROCESSED_FILES_SQL),
    (ledger.file_state, ledger.FILE_STATE_SQL),
    (ledger.grown_files, ledger.GROWN_FILES_SQL),
    (ledger.ledger_reconciliation, ledger.LEDGER_RECONCILIATION_SQL),
    (ledger.file_ledger_rows, ledger.FILE_LEDGER_ROWS_SQL),
    (ledger.advance_ledger_offsets, ledger.ADVANCE_LEDGER_OFFSETS_SQL),
    (ledger.scan_report, ledger.SCAN_REPORT_SQL),
    (ledger.scan_summary, ledger.SCAN_SUMMARY_SQL),
]

TABLES = ["log_lines", "log_files", "log_dirs", "ingest_ledger", "map_aliases", "country_codes"]
ORDERED = {reports.daily_raid_counts, reports.map_country_matrix, reports.map_distribution, reports.server_distribution, reports.country_distribution,
           reports.country_top8_misc, reports.recent_raids, reports.raw_map_counts}


def _norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(records):
    return [tuple(_norm(v) for v in r) for r in records]


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_equals_reference(spark, folder, duck, job, sql):
    result = job(spark, folder)
    got = _rows(result.collect())
    cur = duck.execute(sql)
    want = _rows(cur.fetchall())
    assert [d[0] for d in cur.description] == result.columns
    if job in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=_sort_key) == sorted(want, key=_sort_key)
