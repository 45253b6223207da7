"""Catalog jobs over the collected listings ``log_files`` and ``log_dirs``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from raidscope.operators import catalog as C
from raidscope.plans.parsing import REPORT_NOW
from raidscope.sources.tables import read_table


def log_file_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.log_file_catalog(read_table(spark, base_dir, "log_files"))


def distinct_files_across_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.distinct_files(log_file_catalog(spark, base_dir))


def relative_file_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.relative_identity(distinct_files_across_roots(spark, base_dir))


def directory_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.directory_summary(read_table(spark, base_dir, "log_dirs"), log_file_catalog(spark, base_dir))


def retention_plan(spark: SparkSession, base_dir: str, keep: int = 5) -> DataFrame:
    return C.retention_plan(read_table(spark, base_dir, "log_dirs"), keep)


def archive_targets(spark: SparkSession, base_dir: str, keep: int = 5, now: dt.datetime = REPORT_NOW) -> DataFrame:
    dirs = read_table(spark, base_dir, "log_dirs")
    return C.archive_targets(C.retention_plan(dirs, keep), dirs, now)


def latest_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.latest_directory(read_table(spark, base_dir, "log_dirs"))


def newest_files_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.newest_files_first(distinct_files_across_roots(spark, base_dir))


def newest_folders_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.newest_folders_first(read_table(spark, base_dir, "log_dirs"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LOG_FILE_CATALOG_SQL = """
SELECT DISTINCT ON (file_path, source) md5(file_path) AS file_id, file_path, source, root, dir_name, file_name,
  modified_at, size_bytes
FROM log_files
WHERE regexp_matches(lower(file_name), 'application(_[0-9]+)?\\.log$')
"""

DISTINCT_FILES_SQL = f"""
SELECT DISTINCT ON (file_path) * FROM ({LOG_FILE_CATALOG_SQL})
ORDER BY file_path, CASE source WHEN 'Log Root' THEN 0 WHEN 'Log Storage' THEN 1 ELSE 2 END, root
"""

RELATIVE_FILE_IDENTITY_SQL = f"""
WITH f AS (SELECT CASE WHEN starts_with(file_path, root || '/') THEN substr(file_path, length(root) + 2) ELSE file_path END AS rel_path,
  file_path, modified_at FROM ({DISTINCT_FILES_SQL}))
SELECT rel_path, CAST(count(*) AS BIGINT) AS path_count,
  arg_min(file_path, (epoch_us(TIMESTAMP '1970-01-01') - epoch_us(modified_at), file_path)) AS newest_path
FROM f GROUP BY rel_path
"""

DIRECTORY_SUMMARY_SQL = f"""
SELECT d.dir_path, d.source, d.root, d.dir_name, d.modified_at,
  CAST((SELECT count(DISTINCT c.file_path) FROM ({LOG_FILE_CATALOG_SQL}) c WHERE c.root = d.root AND c.dir_name = d.dir_name) AS BIGINT) AS file_count
FROM log_dirs d
"""

RETENTION_PLAN_SQL = """
SELECT dir_path, root, dir_name, modified_at, rank,
  CASE WHEN rank <= 5 THEN 'keep' ELSE 'archive' END AS action
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY root ORDER BY modified_at DESC, dir_name, dir_path) AS BIGINT) AS rank
      FROM log_dirs WHERE source = 'Log Root')
"""

ARCHIVE_TARGETS_SQL = f"""
WITH plan AS ({RETENTION_PLAN_SQL}),
storage AS (SELECT DISTINCT root FROM log_dirs WHERE source = 'Log Storage'),
live AS (SELECT DISTINCT root FROM log_dirs WHERE source = 'Log Root'),
pairs AS (
  SELECT l.root AS live_root, min(s.root) AS storage_root FROM live l JOIN storage s
    ON regexp_replace(s.root, '/[^/]*$', '') = l.root
    OR regexp_replace(s.root, '/[^/]*$', '') = regexp_replace(l.root, '/[^/]*$', '')
  GROUP BY l.root)
SELECT p.dir_path,
  CASE WHEN s.storage_root IS NULL THEN NULL
       WHEN EXISTS (SELECT 1 FROM log_dirs d WHERE d.source = 'Log Storage' AND d.root = s.storage_root AND d.dir_name = p.dir_name)
         THEN s.storage_root || '/' || p.dir_name || '_20260101_000000'
       ELSE s.storage_root || '/' || p.dir_name END AS target
FROM plan p LEFT JOIN pairs s ON s.live_root = p.root
WHERE p.action = 'archive'
"""

LATEST_DIRECTORY_SQL = """
SELECT root, dir_name, dir_path, modified_at FROM (
  SELECT *, row_number() OVER (PARTITION BY root ORDER BY modified_at DESC, dir_name, dir_path) AS rk FROM log_dirs)
WHERE rk = 1
"""

NEWEST_FILES_FIRST_SQL = f"""
SELECT file_path, CAST(row_number() OVER (ORDER BY modified_at DESC, file_path) AS BIGINT) AS position, modified_at
FROM ({DISTINCT_FILES_SQL})
"""

NEWEST_FOLDERS_FIRST_SQL = """
SELECT dir_path, root, CAST(row_number() OVER (PARTITION BY root ORDER BY modified_at DESC, dir_path) AS BIGINT) AS position,
  modified_at
FROM log_dirs
"""
