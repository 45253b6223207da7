"""Report jobs over the stored events of the collected ``log_lines`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from raidscope.operators import filters as FL
from raidscope.operators import lookups as LK
from raidscope.operators import played as PL
from raidscope.operators import reports as RP
from raidscope.operators.panel import LATEST, PANEL
from raidscope.plans.parsing import PARSED_RAIDS_SQL, REPORT_NOW, STORED_EVENTS_SQL, events_from_table, parsed_from_table
from raidscope.sources.tables import read_table


def _aliases(spark, base_dir):
    return read_table(spark, base_dir, "map_aliases")


def _countries(spark, base_dir):
    return read_table(spark, base_dir, "country_codes")


def map_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: events per display map name with share of all stored events."""
    return RP.map_distribution(events_from_table(spark, base_dir), _aliases(spark, base_dir))


def map_distribution_last_days(spark: SparkSession, base_dir: str, days=30, now: dt.datetime = REPORT_NOW) -> DataFrame:
    start = FL.last_days_start(days, now)
    return RP.map_distribution(events_from_table(spark, base_dir, now), _aliases(spark, base_dir), start=start)


def server_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.server_distribution(events_from_table(spark, base_dir), _countries(spark, base_dir))


def server_distribution_date_range(
    spark: SparkSession, base_dir: str, start=dt.date(2025, 11, 1), end=dt.date(2025, 11, 30)
) -> DataFrame:
    return RP.server_distribution(events_from_table(spark, base_dir), _countries(spark, base_dir), start, end)


def country_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.country_distribution(server_distribution(spark, base_dir))


def country_top8_misc(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.top_n_with_misc(RP.country_counts(server_distribution(spark, base_dir)), 8)


def latest_raid(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.latest_raid(events_from_table(spark, base_dir))


def raid_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.raid_summary(events_from_table(spark, base_dir), _aliases(spark, base_dir), _countries(spark, base_dir))


def raid_card(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.raid_card(events_from_table(spark, base_dir), _aliases(spark, base_dir), _countries(spark, base_dir))


def recent_raids(spark: SparkSession, base_dir: str, n=5) -> DataFrame:
    return RP.recent_raids(events_from_table(spark, base_dir), _aliases(spark, base_dir), _countries(spark, base_dir), n)


def time_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.time_span(events_from_table(spark, base_dir))


def raw_map_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.raw_map_counts(events_from_table(spark, base_dir))


def raid_id_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.raid_id_reuse(events_from_table(spark, base_dir))


def daily_raid_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.daily_rollup(events_from_table(spark, base_dir))


def distinct_raids_per_map_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.distinct_raids_per_map(events_from_table(spark, base_dir), _aliases(spark, base_dir))


def raids_played(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raids as played: repeated joins of one raid in a file count as one, with their number and times."""
    return PL.raids_played(parsed_from_table(spark, base_dir), _aliases(spark, base_dir))


def map_display_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return LK.map_display_names(events_from_table(spark, base_dir), _aliases(spark, base_dir))


def map_display_name_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return LK.map_display_name_list(_aliases(spark, base_dir))


def datacenter_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return LK.datacenter_location(events_from_table(spark, base_dir))


def datacenter_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return LK.datacenter_countries(events_from_table(spark, base_dir), _countries(spark, base_dir))


def server_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return LK.server_labels(events_from_table(spark, base_dir), _countries(spark, base_dir))


def raids_in_date_range(spark: SparkSession, base_dir: str, start=dt.date(2025, 10, 1), end=dt.date(2025, 10, 31)) -> DataFrame:
    return FL.filter_date_range(events_from_table(spark, base_dir), start, end)


def raids_last_days(spark: SparkSession, base_dir: str, days=7, now: dt.datetime = REPORT_NOW) -> DataFrame:
    return FL.filter_last_days(events_from_table(spark, base_dir, now), days, now)


def raids_by_preset(spark: SparkSession, base_dir: str, preset="Last 90 Days", now: dt.datetime = REPORT_NOW) -> DataFrame:
    return FL.filter_preset(events_from_table(spark, base_dir, now), preset, now)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

_EV = f"ev AS ({STORED_EVENTS_SQL})"

# Display map name of ev.map_raw (alias match ignoring case, 'Unknown' for blanks).
_MAP_NAME_SQL = """CASE WHEN trim(regexp_replace(m.map_raw, '\\s', ' ', 'g')) = '' THEN 'Unknown'
  ELSE coalesce((SELECT a.map_name FROM map_aliases a WHERE lower(a.map_raw) = lower(m.map_raw)), m.map_raw) END"""


def _share_sql(name_col: str, counts: str) -> str:
    return f"""SELECT {name_col}, raid_count, raid_count * 100.0 / sum(raid_count) OVER () AS pct,
  CAST((raid_count * 2000 + sum(raid_count) OVER ()) // (2 * sum(raid_count) OVER ()) // 10 AS VARCHAR) || '.' ||
  CAST((raid_count * 2000 + sum(raid_count) OVER ()) // (2 * sum(raid_count) OVER ()) % 10 AS VARCHAR) || '%' AS pct_label,
  CAST(sum(raid_count) OVER () AS BIGINT) AS total
FROM ({counts})"""


def map_report_sql(where: str = "TRUE") -> str:
    return f"""WITH {_EV},
m AS (SELECT map_raw FROM ev WHERE {where}),
named AS (SELECT {_MAP_NAME_SQL} AS map_name FROM m)
{_share_sql('map_name', 'SELECT map_name, CAST(count(*) AS BIGINT) AS raid_count FROM named GROUP BY map_name')}
ORDER BY raid_count DESC, map_name"""


MAP_DISTRIBUTION_SQL = map_report_sql()
MAP_COUNTS_SQL = f"SELECT map_name, raid_count FROM ({MAP_DISTRIBUTION_SQL})"
MAP_DISTRIBUTION_LAST_30_DAYS_SQL = map_report_sql("event_date >= DATE '2025-12-02'")

# Country and city parts of dc_name, and the country name of a code.
_LOCATED_SQL = """SELECT dc_name,
  CASE WHEN instr(dc_name, '-') > 0 THEN upper(trim(split_part(dc_name, '-', 1))) ELSE 'Unknown' END AS country_code,
  CASE WHEN instr(dc_name, '-') > 0 THEN upper(trim(split_part(dc_name, '-', 2))) ELSE 'Unknown' END AS city_code"""
_COUNTRY_NAME_SQL = """CASE WHEN trim(l.country_code) = '' OR l.country_code = 'Unknown' THEN 'Unknown'
  ELSE coalesce((SELECT c.country_name FROM country_codes c WHERE upper(c.country_code) = upper(l.country_code)), l.country_code) END"""


def server_report_sql(where: str = "TRUE") -> str:
    counts = f"""SELECT dc_name, CAST(count(*) AS BIGINT) AS raid_count FROM ev
  WHERE dc_name <> '' AND {where} GROUP BY dc_name"""
    return f"""WITH {_EV},
c AS ({counts}),
l AS ({_LOCATED_SQL}, raid_count FROM c),
n AS (SELECT l.*, {_COUNTRY_NAME_SQL} AS country_name FROM l),
s AS ({_share_sql('dc_name, country_code, country_name, city_code', 'SELECT * FROM n')})
SELECT dc_name, country_code, country_name, city_code, raid_count, pct, pct_label, total FROM s
ORDER BY raid_count DESC, dc_name"""


SERVER_DISTRIBUTION_SQL = server_report_sql()
SERVER_DISTRIBUTION_NOVEMBER_2025_SQL = server_report_sql(
    "event_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'"
)

COUNTRY_DISTRIBUTION_SQL = f"""SELECT country_name, CAST(sum(raid_count) AS BIGINT) AS raid_count
FROM ({SERVER_DISTRIBUTION_SQL}) GROUP BY country_name ORDER BY raid_count DESC, country_name"""

COUNTRY_TOP8_MISC_SQL = f"""WITH r AS (
  SELECT country_name, raid_count, row_number() OVER (ORDER BY raid_count DESC, country_name) AS rk
  FROM ({COUNTRY_DISTRIBUTION_SQL}))
SELECT CAST(rk AS BIGINT) AS rank, country_name, raid_count FROM r WHERE rk <= 8
UNION ALL
SELECT 9, 'Misc', CAST(sum(raid_count) AS BIGINT) FROM r WHERE rk > 8 HAVING sum(raid_count) > 0
ORDER BY rank"""

_LATEST_SQL = f"""WITH {_EV}
SELECT file_id, line_no, event_ts, ip, map_raw, raid_id, dc_name, dc_code FROM ev
ORDER BY event_ts DESC, file_id DESC, line_no DESC LIMIT 1"""
LATEST_RAID_SQL = _LATEST_SQL

RAW_MAP_COUNTS_SQL = f"""WITH {_EV}
SELECT map_raw, CAST(count(*) AS BIGINT) AS raid_count FROM ev GROUP BY map_raw ORDER BY raid_count DESC, map_raw"""

TIME_SPAN_SQL = f"""WITH {_EV}
SELECT min(event_ts) AS first_ts, max(event_ts) AS last_ts,
  CASE WHEN min(event_ts) IS NULL THEN 'Date Range: No data'
       WHEN CAST(min(event_ts) AS DATE) = CAST(max(event_ts) AS DATE) THEN 'Date: ' || strftime(min(event_ts), '%Y-%m-%d')
       ELSE 'Date Range: ' || strftime(min(event_ts), '%Y-%m-%d') || ' to ' || strftime(max(event_ts), '%Y-%m-%d') END AS label
FROM ev"""

RAID_ID_REUSE_SQL = f"""WITH {_EV}
SELECT raid_id, CAST(count(*) AS BIGINT) AS event_count, CAST(count(DISTINCT file_id) AS BIGINT) AS file_count,
  min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM ev WHERE raid_id <> '' GROUP BY raid_id HAVING count(*) >= 2"""

DAILY_RAID_ROLLUP_SQL = f"""WITH {_EV}
SELECT event_date, map_raw, dc_name, CAST(count(*) AS BIGINT) AS raid_count FROM ev GROUP BY ALL"""

RAIDS_PLAYED_SQL = f"""WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no)
    - row_number() OVER (PARTITION BY file_path, raid_id ORDER BY line_no) AS run
  FROM ({PARSED_RAIDS_SQL}) WHERE raid_id <> '')
SELECT m.file_path, m.first_line_no, m.raid_id, m.join_count, m.first_ts, m.last_ts,
  CASE WHEN m.map_raw IS NULL THEN 'Unknown' ELSE {_MAP_NAME_SQL} END AS map_name, m.dc_name
FROM (SELECT file_path, raid_id, min(line_no) AS first_line_no, count(*) AS join_count, min(event_ts) AS first_ts,
        max(event_ts) AS last_ts, first(map_raw ORDER BY line_no) AS map_raw, first(dc_name ORDER BY line_no) AS dc_name
      FROM m GROUP BY file_path, raid_id, run) m"""

MAP_DISPLAY_NAMES_SQL = f"""WITH {_EV}
SELECT m.map_raw, {_MAP_NAME_SQL} AS map_name FROM (SELECT DISTINCT map_raw FROM ev) m"""

MAP_DISPLAY_NAME_LIST_SQL = "SELECT map_name FROM map_aliases UNION SELECT 'Unknown'"

DATACENTER_LOCATION_SQL = f"""WITH {_EV}
{_LOCATED_SQL} FROM (SELECT DISTINCT dc_name FROM ev WHERE dc_name <> '')"""

DATACENTER_COUNTRIES_SQL = f"""WITH l AS (SELECT DISTINCT country_code FROM ({DATACENTER_LOCATION_SQL}))
SELECT l.country_code, {_COUNTRY_NAME_SQL} AS country_name FROM l"""

SERVER_LABELS_SQL = f"""WITH l AS ({DATACENTER_LOCATION_SQL})
SELECT dc_name, CASE WHEN l.country_code = 'Unknown' THEN 'Unknown'
  ELSE ({_COUNTRY_NAME_SQL}) || ' (' || city_code || ')' END AS label FROM l"""

RAIDS_IN_OCTOBER_2025_SQL = f"""WITH {_EV}
SELECT * FROM ev WHERE event_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'"""

RAIDS_LAST_7_DAYS_SQL = f"""WITH {_EV}
SELECT * FROM ev WHERE event_date >= DATE '2025-12-25'"""

RAIDS_LAST_90_DAYS_PRESET_SQL = f"""WITH {_EV}
SELECT * FROM ev WHERE event_date >= DATE '2025-10-03'"""

RECENT_RAIDS_SQL = f"""WITH {_EV},
top AS (SELECT * FROM ev ORDER BY event_ts DESC, file_id DESC, line_no DESC LIMIT 5),
m AS (SELECT top.*, row_number() OVER (ORDER BY event_ts DESC, file_id DESC, line_no DESC) AS position FROM top),
l AS (SELECT m.*, {_MAP_NAME_SQL} AS map_name,
  CASE WHEN instr(dc_name, '-') > 0 THEN upper(trim(split_part(dc_name, '-', 1))) ELSE 'Unknown' END AS country_code,
  CASE WHEN instr(dc_name, '-') > 0 THEN upper(trim(split_part(dc_name, '-', 2))) ELSE 'Unknown' END AS city_code FROM m)
SELECT CAST(position AS BIGINT) AS position, event_ts, map_name, {_COUNTRY_NAME_SQL} AS country_name, city_code, raid_id
FROM l ORDER BY position"""

# The newest event described: display map, country and city, and the location text.
_DESCRIBED_LATEST_SQL = f"""WITH m AS ({LATEST_RAID_SQL}),
l AS (SELECT m.*, {_MAP_NAME_SQL} AS map_name,
  CASE WHEN instr(dc_name, '-') > 0 THEN upper(trim(split_part(dc_name, '-', 1))) ELSE 'Unknown' END AS country_code,
  CASE WHEN instr(dc_name, '-') > 0 THEN upper(trim(split_part(dc_name, '-', 2))) ELSE 'Unknown' END AS city_code FROM m),
d AS (SELECT l.*, {_COUNTRY_NAME_SQL} AS country_name FROM l)
SELECT d.*, CASE WHEN city_code = '' THEN country_name ELSE country_name || ', ' || city_code END AS location FROM d"""

RAID_SUMMARY_SQL = f"""WITH d AS ({_DESCRIBED_LATEST_SQL})
SELECT coalesce((SELECT 'Last raid (' || raid_id || ') on ' || map_name || ' at ' || strftime(event_ts, '%Y-%m-%d %H:%M')
  || ' played on ' || location || ' (' || ip || ')' FROM d), 'No raid data available') AS summary"""

RAID_CARD_SQL = f"""WITH d AS ({_DESCRIBED_LATEST_SQL})
SELECT coalesce((SELECT map_name FROM d), 'No raid data') AS map_name,
  coalesce((SELECT location || ' • ' || ip FROM d), '') AS details,
  coalesce((SELECT strftime(event_ts, '%Y-%m-%d %H:%M') FROM d), '') AS played_at"""


def daily_raid_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per day with a running total over all stored events."""
    return RP.daily_raid_counts(events_from_table(spark, base_dir))


def map_country_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per display map and server country."""
    return RP.map_country_matrix(events_from_table(spark, base_dir), _aliases(spark, base_dir), _countries(spark, base_dir))


DAILY_RAID_COUNTS_SQL = f"""WITH {_EV}
SELECT event_date, CAST(count(*) AS BIGINT) AS raid_count,
  CAST(sum(count(*)) OVER (ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_count
FROM ev GROUP BY event_date ORDER BY event_date"""

MAP_COUNTRY_MATRIX_SQL = f"""WITH {_EV},
l AS (SELECT m.map_raw, {_MAP_NAME_SQL} AS map_name,
  CASE WHEN instr(m.dc_name, '-') > 0 THEN upper(trim(split_part(m.dc_name, '-', 1))) ELSE 'Unknown' END AS country_code
  FROM ev m)
SELECT map_name, {_COUNTRY_NAME_SQL} AS country_name, CAST(count(*) AS BIGINT) AS raid_count
FROM l GROUP BY ALL ORDER BY raid_count DESC, map_name, country_name"""


def panel_sql(reports: dict[str, str], columns: dict[str, str]) -> str:
    """All rows of the named reports, given as SQL, with the same columns."""
    places = {
        "map_distribution": "row_number() OVER (ORDER BY raid_count DESC, map_name) AS position, *",
        "server_distribution": "row_number() OVER (ORDER BY raid_count DESC, dc_name) AS position, *",
        "country_top8_misc": "rank AS position, * EXCLUDE (rank)",
        "recent_raids": "*",
    }
    nothing = ", ".join(f"CAST(NULL AS {t.replace('string', 'varchar').replace('timestamp_ntz', 'timestamp')}) AS {c}" for c, t in columns.items())
    parts = [f"SELECT {nothing} WHERE FALSE"]
    parts += [f"SELECT '{name}' AS report, {places.get(name, '1 AS position, *')} FROM ({sql})" for name, sql in reports.items()]
    return " UNION ALL BY NAME ".join(parts)


LIVE_REPORTS_SQL = panel_sql(
    {
        "latest_raid": LATEST_RAID_SQL,
        "map_distribution": MAP_DISTRIBUTION_SQL,
        "server_distribution": SERVER_DISTRIBUTION_SQL,
        "country_top8_misc": COUNTRY_TOP8_MISC_SQL,
        "recent_raids": RECENT_RAIDS_SQL,
        "time_span": TIME_SPAN_SQL,
    },
    PANEL | LATEST,
)
