"""Explicit schemas of the frames the jobs read and write."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LINES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

FILES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("source", StringType()),
        StructField("root", StringType()),
        StructField("dir_name", StringType()),
        StructField("file_name", StringType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("size_bytes", LongType()),
    ]
)

DIRS = StructType(
    [
        StructField("dir_path", StringType()),
        StructField("source", StringType()),
        StructField("root", StringType()),
        StructField("dir_name", StringType()),
        StructField("modified_at", TimestampNTZType()),
    ]
)

# Stored raid events, one per raid line; (file_id, line_no) is the key.
RAIDS = StructType(
    [
        StructField("file_id", StringType()),
        StructField("line_no", LongType()),
        StructField("event_ts", TimestampNTZType()),
        StructField("ip", StringType()),
        StructField("map_raw", StringType()),
        StructField("raid_id", StringType()),
        StructField("dc_code", StringType()),
        StructField("dc_name", StringType()),
        StructField("ingested_at", TimestampNTZType()),
        StructField("ts_imputed", BooleanType()),
        StructField("event_date", DateType()),
    ]
)
RAID_COLUMNS = [f.name for f in RAIDS.fields]

# Parsed raid lines before stored form: absent fields are null; key (file_path, line_no).
PARSED_RAIDS = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", LongType()),
        StructField("event_ts", TimestampNTZType()),
        StructField("ip", StringType()),
        StructField("map_raw", StringType()),
        StructField("raid_id", StringType()),
        StructField("dc_name", StringType()),
        StructField("dc_code", StringType()),
    ]
)

# The file ledger: one row per ingested file.
LEDGER = StructType(
    [
        StructField("file_id", StringType()),
        StructField("file_name", StringType()),
        StructField("file_path", StringType()),
        StructField("processed_at", TimestampNTZType()),
        StructField("item_count", LongType()),
        StructField("processed_lines", LongType()),
        StructField("size_bytes", LongType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

ALIASES = StructType([StructField("map_raw", StringType()), StructField("map_name", StringType())])
COUNTRIES = StructType([StructField("country_code", StringType()), StructField("country_name", StringType())])

LOG_ROOT = "Log Root"
LOG_STORAGE = "Log Storage"
