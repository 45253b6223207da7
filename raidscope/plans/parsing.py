"""Jobs that turn collected log lines into raid events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from raidscope.functions import fields as fx
from raidscope.operators import lines as L
from raidscope.operators import playtime as PT
from raidscope.operators import raids as R
from raidscope.operators.ledger import file_item_counts as _file_item_counts
from raidscope.schemas import PARSED_RAIDS
from raidscope.sources import fs
from raidscope.sources.checkpoint import work_folder
from raidscope.sources.tables import read_table, table_path

# Fixed clock of the stored-event jobs: missing timestamps and ingest times use it.
REPORT_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)


# Parsed raid tables already written in this process, by session and table version.
_PARSED: dict[tuple, str] = {}


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed ``log_lines`` table with the columns ``event_day`` and ``timed``.

    The lines are parsed once per session and table version into a Parquet table
    in the shared checkpoint folder, and every job reads that table, as reports
    over the event store do. A changed table (new modification time or size) is
    parsed again. Events are sorted by time over files of a sound size, so filters on
    ``event_day`` skip files and row groups by their statistics. Those without a time
    have a partition of their own.
    """
    source = table_path(base_dir, "log_lines")
    key = (spark.sparkContext.applicationId, source, fs.version(spark, source))
    parsed = _PARSED.get(key)
    if parsed is None or not fs.exists(spark, parsed):
        parsed = f"{work_folder(spark, 'parsed-raids')}/raids"
        raids = R.parse_raids(read_table(spark, base_dir, "log_lines"))
        raids = raids.withColumns({"event_day": F.to_date("event_ts"), "timed": F.col("event_ts").isNotNull()})
        order = ["timed", "event_ts", "file_path", "line_no"]
        raids.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("timed").parquet(parsed)
        _PARSED[key] = parsed
    added = [StructField("event_day", DateType()), StructField("timed", BooleanType())]
    return spark.read.schema(StructType([*PARSED_RAIDS.fields, *added])).parquet(parsed)


def parsed_from_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed raid events of the collected ``log_lines`` table, absent fields null."""
    return _parsed(spark, base_dir).drop("event_day", "timed")


_COUNTED: dict[tuple, str] = {}


def counts_from_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-file line counts of the collected ``log_lines`` table (one row per file).

    Computed once per session and table version and written to the checkpoint
    folder, like the parsed table; the ledger jobs all compare against it.
    """
    source = table_path(base_dir, "log_lines")
    key = (spark.sparkContext.applicationId, source, fs.version(spark, source))
    counted = _COUNTED.get(key)
    if counted is None or not fs.exists(spark, counted):
        counted = f"{work_folder(spark, 'line-counts')}/counts"
        L.line_counts(read_table(spark, base_dir, "log_lines")).write.parquet(counted)
        _COUNTED[key] = counted
    return spark.read.schema("file_path string, line_count long, max_line_no long").parquet(counted)


def events_from_table(spark: SparkSession, base_dir: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    """Stored events of the collected ``log_lines`` table (the parsed table in stored form)."""
    parsed = _parsed(spark, base_dir)
    # Apart, so that a filter on the date of events with a time reaches the scan as it is.
    untimed = parsed.filter("not timed").withColumn("event_day", F.lit(now.date()))
    return R.fill_defaults(parsed.filter("timed"), now).unionAll(R.fill_defaults(untimed, now))


def dedupe_delivered_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.dedupe_lines(read_table(spark, base_dir, "log_lines"))


def raid_line_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.raid_line_filter(read_table(spark, base_dir, "log_lines"))


def extract_message_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.extract_message_fields(R.raid_line_filter(read_table(spark, base_dir, "log_lines")))


def line_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.line_event_times(read_table(spark, base_dir, "log_lines"))


def play_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds that each machine was played on each day, by the times of all its lines."""
    lines = read_table(spark, base_dir, "log_lines")
    return PT.play_time(lines.select(PT.machine_name(F.col("file_path")).alias("machine"), fx.event_time(F.col("line")).alias("event_ts")))


def sid_datacenter(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.sid_datacenters(extract_message_fields(spark, base_dir))


def parse_raid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_from_table(spark, base_dir)


def raid_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    return events_from_table(spark, base_dir)


def rejected_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rejected_lines(read_table(spark, base_dir, "log_lines"))


def format_drift_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health of parsing for each client version, to notice a changed log format early."""
    return R.format_drift(read_table(spark, base_dir, "log_lines"))


def imputed_timestamp_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.imputed_timestamp_rows(read_table(spark, base_dir, "log_lines"))


def line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts_from_table(spark, base_dir)


def lines_after_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.lines_after_offset(read_table(spark, base_dir, "log_lines"), read_table(spark, base_dir, "ingest_ledger"))


def file_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _file_item_counts(counts_from_table(spark, base_dir), events_from_table(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Fields are located with substring arithmetic rather
# than the regular expressions the jobs use, so both cannot share one mistake.

# Unicode white space as a regex class, and a trim built on it.
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trim_sql(expr: str) -> str:
    return (
        f"regexp_replace(regexp_replace({expr}, '^{WHITE_SPACE_CLASS}+', ''), "
        f"'{WHITE_SPACE_CLASS}+$', '')"
    )


def _field_sql(marker: str, stop: str) -> str:
    after = f"substr(content, instr(content, '{marker}') + {len(marker)})"
    stop_sql = stop.replace("'", "''")
    value = f"CASE WHEN instr({after}, '{stop_sql}') > 0 THEN substr({after}, 1, instr({after}, '{stop_sql}') - 1) ELSE {after} END"
    return f"CASE WHEN instr(content, '{marker}') > 0 THEN {_trim_sql(value)} END"


_HEAD_SQL = _trim_sql("regexp_replace(split_part(line, '|', 1), '^\\x{FEFF}', '')")

DISTINCT_LINES_SQL = "SELECT DISTINCT file_path, line_no, line FROM log_lines"

RAID_LINES_SQL = f"""
SELECT file_path, line_no, line FROM ({DISTINCT_LINES_SQL})
WHERE instr(line, 'Ip:') > 0 AND instr(line, 'Profileid:') > 0
  AND length(line) - length(replace(line, '|', '')) >= 3
"""

EXTRACTED_FIELDS_SQL = f"""
SELECT file_path, line_no,
  {_field_sql('Ip: ', ',')} AS ip,
  {_field_sql('Location: ', ',')} AS map_raw,
  {_field_sql('shortId: ', "'")} AS raid_id,
  {_field_sql('Sid: ', ',')} AS sid
FROM (SELECT file_path, line_no, substr(line, instr(line, 'Profileid:')) AS content FROM ({RAID_LINES_SQL}))
"""

LINE_TIMES_SQL = f"""
SELECT file_path, line_no,
  CASE WHEN regexp_full_match(head, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
        AND substr(head, 12, 2) <= '23'
       THEN TRY_CAST(replace(head, 'T', ' ') AS TIMESTAMP) END AS event_ts
FROM (SELECT file_path, line_no, {_HEAD_SQL} AS head FROM ({DISTINCT_LINES_SQL}))
"""

SID_DATACENTER_SQL = f"""
SELECT DISTINCT sid,
  nullif(regexp_extract(sid, '^([A-Z]+-[A-Z]+)([0-9]+)', 1), '') AS dc_name,
  nullif(regexp_extract(sid, '^([A-Z]+-[A-Z]+)([0-9]+)', 2), '') AS dc_code
FROM ({EXTRACTED_FIELDS_SQL}) WHERE sid IS NOT NULL
"""

PARSED_RAIDS_SQL = f"""
SELECT f.file_path, f.line_no, t.event_ts, f.ip, f.map_raw, f.raid_id,
  nullif(regexp_extract(f.sid, '^([A-Z]+-[A-Z]+)([0-9]+)', 1), '') AS dc_name,
  nullif(regexp_extract(f.sid, '^([A-Z]+-[A-Z]+)([0-9]+)', 2), '') AS dc_code
FROM ({EXTRACTED_FIELDS_SQL}) f JOIN ({LINE_TIMES_SQL}) t USING (file_path, line_no)
"""

STORED_EVENTS_SQL = f"""
SELECT md5(file_path) AS file_id, line_no,
  coalesce(event_ts, TIMESTAMP '2026-01-01 00:00:00') AS event_ts,
  coalesce(ip, '') AS ip, coalesce(map_raw, '') AS map_raw, coalesce(raid_id, '') AS raid_id,
  coalesce(dc_code, '') AS dc_code, coalesce(dc_name, '') AS dc_name,
  TIMESTAMP '2026-01-01 00:00:00' AS ingested_at, event_ts IS NULL AS ts_imputed,
  CAST(coalesce(event_ts, TIMESTAMP '2026-01-01 00:00:00') AS DATE) AS event_date
FROM ({PARSED_RAIDS_SQL})
"""

REJECTED_LINES_SQL = f"""
SELECT file_path, line_no, line,
  CASE WHEN instr(line, 'Profileid:') = 0 THEN 'no_profileid' ELSE 'few_fields' END AS reason
FROM ({DISTINCT_LINES_SQL})
WHERE instr(line, 'Ip:') > 0
  AND NOT (instr(line, 'Profileid:') > 0 AND length(line) - length(replace(line, '|', '')) >= 3)
"""

FORMAT_DRIFT_SQL = f"""
SELECT version, count(*) AS line_count, count(r.line_no) AS raid_lines, count(q.line_no) AS rejected_lines,
  count(r.line_no) FILTER (r.event_ts IS NULL) AS no_time,
  {", ".join(f"count(r.line_no) FILTER ({_trim_sql(f'coalesce(r.{c}, {chr(39) * 2})')} = '') AS {n}"
             for c, n in (("ip", "no_ip"), ("map_raw", "no_map"), ("raid_id", "no_raid_id"), ("dc_name", "no_dc")))}
FROM (SELECT file_path, line_no, {_trim_sql("split_part(line, '|', 2)")} AS version FROM ({DISTINCT_LINES_SQL})) l
LEFT JOIN ({PARSED_RAIDS_SQL}) r USING (file_path, line_no)
LEFT JOIN ({REJECTED_LINES_SQL}) q USING (file_path, line_no)
GROUP BY version
"""

IMPUTED_TIMESTAMPS_SQL = f"""
SELECT r.file_path, r.line_no, split_part(r.line, '|', 1) AS ts_text
FROM ({RAID_LINES_SQL}) r JOIN ({LINE_TIMES_SQL}) t USING (file_path, line_no)
WHERE t.event_ts IS NULL
"""

LINE_COUNTS_SQL = """
SELECT file_path, count(DISTINCT line_no) AS line_count, max(line_no) AS max_line_no
FROM log_lines GROUP BY file_path
"""

LINES_AFTER_OFFSET_SQL = f"""
SELECT l.file_path, l.line_no, l.line
FROM ({DISTINCT_LINES_SQL}) l
LEFT JOIN ingest_ledger g ON g.file_id = md5(l.file_path)
WHERE l.line_no > coalesce(g.processed_lines, 0)
"""

FILE_ITEM_COUNTS_SQL = f"""
WITH ev AS ({STORED_EVENTS_SQL})
SELECT c.file_path, md5(c.file_path) AS file_id,
  CAST((SELECT count(*) FROM ev WHERE ev.file_id = md5(c.file_path)) AS BIGINT) AS item_count,
  c.line_count
FROM ({LINE_COUNTS_SQL}) c
"""

PLAY_TIME_SQL = f"""
WITH t AS (SELECT DISTINCT array_to_string(string_split(file_path, '/')[1:4], '/') AS machine, event_ts
           FROM ({LINE_TIMES_SQL}) WHERE event_ts IS NOT NULL),
n AS (SELECT *, lag(event_ts) OVER (PARTITION BY machine ORDER BY event_ts) AS before FROM t),
p AS (SELECT machine, event_ts, CASE WHEN event_ts - before <= INTERVAL 30 MINUTE THEN before ELSE event_ts END AS since FROM n)
SELECT machine, day, sum(micros) / 1000000 AS played_seconds FROM (
  SELECT machine, CAST(event_ts AS DATE) AS day,
    date_diff('microsecond', greatest(since, date_trunc('day', event_ts)), event_ts) AS micros FROM p
  UNION ALL
  SELECT machine, CAST(since AS DATE), date_diff('microsecond', since, date_trunc('day', event_ts)) FROM p
  WHERE since < date_trunc('day', event_ts))
GROUP BY machine, day
"""
