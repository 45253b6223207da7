"""Ledger jobs: compare the collected listing and lines with the ingest ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidscope.operators import ledger as G
from raidscope.plans.catalog import DISTINCT_FILES_SQL, distinct_files_across_roots, log_file_catalog
from raidscope.plans.parsing import LINE_COUNTS_SQL, REPORT_NOW, STORED_EVENTS_SQL, counts_from_table, events_from_table
from raidscope.schemas import LOG_ROOT
from raidscope.sources.tables import read_table


def _ledger(spark, base_dir):
    return read_table(spark, base_dir, "ingest_ledger")


def unprocessed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    files = distinct_files_across_roots(spark, base_dir)
    return G.unprocessed_files(files, _ledger(spark, base_dir)).select("file_id", "file_path")


def file_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.file_state(distinct_files_across_roots(spark, base_dir), _ledger(spark, base_dir))


def grown_files(spark: SparkSession, base_dir: str) -> DataFrame:
    files = distinct_files_across_roots(spark, base_dir)
    return G.grown_files(files, _ledger(spark, base_dir), counts_from_table(spark, base_dir))


def ledger_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    files = distinct_files_across_roots(spark, base_dir)
    return G.ledger_reconciliation(_ledger(spark, base_dir), files, counts_from_table(spark, base_dir))


def file_ledger_rows(spark: SparkSession, base_dir: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    files = distinct_files_across_roots(spark, base_dir)
    new = G.unprocessed_files(files, _ledger(spark, base_dir))
    return G.file_ledger_rows(new, counts_from_table(spark, base_dir), events_from_table(spark, base_dir, now), now)


def _grown_update(files, ledger, counts, events):
    """Grown files with their catalog size, and the events after their old offsets."""
    grown = G.grown_files(files, ledger, counts).join(files.select("file_id", "size_bytes"), "file_id")
    offsets = grown.select("file_id", F.col("processed_lines").alias("__offset"))
    after = events.join(offsets, "file_id").filter(F.col("line_no") > F.col("__offset")).drop("__offset")
    return grown, after, counts, events


def advance_ledger_offsets(spark: SparkSession, base_dir: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    files = distinct_files_across_roots(spark, base_dir)
    ledger = _ledger(spark, base_dir)
    grown, after, _, _ = _grown_update(files, ledger, counts_from_table(spark, base_dir), events_from_table(spark, base_dir, now))
    return G.advance_offsets(ledger, grown, after, now)


def poll_scope(catalog: DataFrame) -> DataFrame:
    """Files a poll visits: application logs inside a first-level folder of a live root."""
    live = catalog.filter((F.col("source") == LOG_ROOT) & F.col("dir_name").isNotNull())
    return live.dropDuplicates(["file_path"])


def ledger_after_poll(spark: SparkSession, base_dir: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    polled = poll_scope(log_file_catalog(spark, base_dir))
    ledger = _ledger(spark, base_dir)
    grown, after, counts, events = _grown_update(polled, ledger, counts_from_table(spark, base_dir), events_from_table(spark, base_dir, now))
    inserted = G.file_ledger_rows(G.unprocessed_files(polled, ledger), counts, events, now)
    return G.upsert_ledger(ledger, inserted, grown, after, now)


def scan_report(spark: SparkSession, base_dir: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    files = distinct_files_across_roots(spark, base_dir)
    return G.scan_report(files, _ledger(spark, base_dir), events_from_table(spark, base_dir, now))


def scan_summary(spark: SparkSession, base_dir: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    files = distinct_files_across_roots(spark, base_dir)
    dirs = read_table(spark, base_dir, "log_dirs")
    return G.scan_summary(dirs, files, _ledger(spark, base_dir), events_from_table(spark, base_dir, now))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

UNPROCESSED_FILES_SQL = f"""
SELECT file_id, file_path FROM ({DISTINCT_FILES_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM ingest_ledger g WHERE g.file_id = f.file_id)
"""

FILE_STATE_SQL = f"""
SELECT f.file_id, f.file_path, g.file_id IS NOT NULL AS known, CAST(coalesce(g.processed_lines, 0) AS BIGINT) AS processed_lines
FROM ({DISTINCT_FILES_SQL}) f LEFT JOIN ingest_ledger g ON g.file_id = f.file_id
"""

GROWN_FILES_SQL = f"""
SELECT f.file_id, f.file_path, g.processed_lines, CAST(coalesce(c.line_count, 0) AS BIGINT) AS line_count
FROM ({DISTINCT_FILES_SQL}) f JOIN ingest_ledger g ON g.file_id = f.file_id
LEFT JOIN ({LINE_COUNTS_SQL}) c ON c.file_path = f.file_path
WHERE coalesce(c.line_count, 0) > g.processed_lines
"""

LEDGER_RECONCILIATION_SQL = f"""
SELECT g.file_id, g.file_path, g.processed_lines,
  CASE WHEN f.file_id IS NULL THEN NULL ELSE CAST(coalesce(c.line_count, 0) AS BIGINT) END AS line_count,
  CASE WHEN f.file_id IS NULL THEN 'missing'
       WHEN coalesce(c.line_count, 0) > g.processed_lines THEN 'grown'
       WHEN coalesce(c.line_count, 0) < g.processed_lines THEN 'truncated'
       ELSE 'current' END AS status
FROM ingest_ledger g LEFT JOIN ({DISTINCT_FILES_SQL}) f ON f.file_id = g.file_id
LEFT JOIN ({LINE_COUNTS_SQL}) c ON c.file_path = f.file_path
"""

FILE_LEDGER_ROWS_SQL = f"""
WITH ev AS ({STORED_EVENTS_SQL})
SELECT f.file_id, f.file_name, f.file_path, TIMESTAMP '2026-01-01 00:00:00' AS processed_at,
  CAST((SELECT count(*) FROM ev WHERE ev.file_id = f.file_id) AS BIGINT) AS item_count,
  CAST(coalesce(c.line_count, 0) AS BIGINT) AS processed_lines, f.size_bytes
FROM ({DISTINCT_FILES_SQL}) f LEFT JOIN ({LINE_COUNTS_SQL}) c ON c.file_path = f.file_path
WHERE NOT EXISTS (SELECT 1 FROM ingest_ledger g WHERE g.file_id = f.file_id)
"""

ADVANCE_LEDGER_OFFSETS_SQL = f"""
WITH ev AS ({STORED_EVENTS_SQL}),
grown AS ({GROWN_FILES_SQL}),
upd AS (SELECT gr.file_id, gr.line_count, f.size_bytes,
          (SELECT count(*) FROM ev WHERE ev.file_id = gr.file_id AND ev.line_no > gr.processed_lines) AS added
        FROM grown gr JOIN ({DISTINCT_FILES_SQL}) f ON f.file_id = gr.file_id)
SELECT g.file_id, g.file_name, g.file_path,
  CASE WHEN u.file_id IS NULL THEN g.processed_at ELSE TIMESTAMP '2026-01-01 00:00:00' END AS processed_at,
  CAST(CASE WHEN u.file_id IS NULL THEN g.item_count ELSE g.item_count + u.added END AS BIGINT) AS item_count,
  CAST(CASE WHEN u.file_id IS NULL THEN g.processed_lines ELSE u.line_count END AS BIGINT) AS processed_lines,
  CAST(CASE WHEN u.file_id IS NULL THEN g.size_bytes ELSE u.size_bytes END AS BIGINT) AS size_bytes
FROM ingest_ledger g LEFT JOIN upd u ON u.file_id = g.file_id
"""

SCAN_REPORT_SQL = f"""
WITH ev AS ({STORED_EVENTS_SQL})
SELECT f.file_path, f.file_name, f.modified_at, '[' || f.source || ']' AS source_label,
  CAST((f.size_bytes * 200 + 1024) // 2048 // 100 AS VARCHAR) || '.' ||
  lpad(CAST((f.size_bytes * 200 + 1024) // 2048 % 100 AS VARCHAR), 2, '0') || ' KB' AS size_label,
  CASE WHEN EXISTS (SELECT 1 FROM ingest_ledger g WHERE g.file_id = f.file_id) THEN 'Already processed'
       ELSE CAST((SELECT count(*) FROM ev WHERE ev.file_id = f.file_id) AS VARCHAR) END AS status
FROM ({DISTINCT_FILES_SQL}) f
"""

SCAN_SUMMARY_SQL = f"""
WITH ev AS ({STORED_EVENTS_SQL}),
f AS (SELECT d.file_id, EXISTS (SELECT 1 FROM ingest_ledger g WHERE g.file_id = d.file_id) AS known,
        (SELECT count(*) FROM ev WHERE ev.file_id = d.file_id) AS items FROM ({DISTINCT_FILES_SQL}) d)
SELECT CAST((SELECT count(*) FROM log_dirs) AS BIGINT) AS folders,
  CAST(count(*) AS BIGINT) AS files,
  CAST(coalesce(sum(CASE WHEN NOT known THEN items ELSE 0 END), 0) AS BIGINT) AS items_parsed,
  CAST(count(*) FILTER (WHERE NOT known AND items > 0) AS BIGINT) AS files_saved,
  CAST(count(*) FILTER (WHERE known) AS BIGINT) AS files_skipped
FROM f
"""

# Poll scope: application logs inside a first-level folder of a live root.
_POLLED_SQL = f"""SELECT * FROM ({DISTINCT_FILES_SQL}) WHERE file_id IN (
  SELECT md5(file_path) FROM log_files WHERE source = 'Log Root' AND dir_name IS NOT NULL
    AND regexp_matches(lower(file_name), 'application(_[0-9]+)?\\.log$'))"""

LEDGER_AFTER_POLL_SQL = f"""
WITH ev AS ({STORED_EVENTS_SQL}),
polled AS ({_POLLED_SQL}),
counts AS ({LINE_COUNTS_SQL}),
grown AS (
  SELECT p.file_id, CAST(coalesce(c.line_count, 0) AS BIGINT) AS line_count, p.size_bytes,
    (SELECT count(*) FROM ev WHERE ev.file_id = p.file_id AND ev.line_no > g.processed_lines) AS added
  FROM polled p JOIN ingest_ledger g ON g.file_id = p.file_id LEFT JOIN counts c ON c.file_path = p.file_path
  WHERE coalesce(c.line_count, 0) > g.processed_lines)
SELECT g.file_id, g.file_name, g.file_path,
  CASE WHEN u.file_id IS NULL THEN g.processed_at ELSE TIMESTAMP '2026-01-01 00:00:00' END AS processed_at,
  CAST(CASE WHEN u.file_id IS NULL THEN g.item_count ELSE g.item_count + u.added END AS BIGINT) AS item_count,
  CAST(CASE WHEN u.file_id IS NULL THEN g.processed_lines ELSE u.line_count END AS BIGINT) AS processed_lines,
  CAST(CASE WHEN u.file_id IS NULL THEN g.size_bytes ELSE u.size_bytes END AS BIGINT) AS size_bytes
FROM ingest_ledger g LEFT JOIN grown u ON u.file_id = g.file_id
UNION ALL
SELECT p.file_id, p.file_name, p.file_path, TIMESTAMP '2026-01-01 00:00:00',
  CAST((SELECT count(*) FROM ev WHERE ev.file_id = p.file_id) AS BIGINT),
  CAST(coalesce(c.line_count, 0) AS BIGINT), p.size_bytes
FROM polled p LEFT JOIN counts c ON c.file_path = p.file_path
WHERE NOT EXISTS (SELECT 1 FROM ingest_ledger g WHERE g.file_id = p.file_id)
"""
