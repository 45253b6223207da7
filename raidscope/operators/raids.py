"""From log lines to raid events: filter, extract, parse and put into stored form."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidscope.functions import fields as fx
from raidscope.functions.text import file_id, trim_unicode
from raidscope.schemas import RAID_COLUMNS
from raidscope.operators.lines import dedupe_lines

TEXT_FIELDS = ["ip", "map_raw", "raid_id", "dc_name", "dc_code"]


def format_drift(lines: DataFrame) -> DataFrame:
    """Per client version, how many lines are raid lines or rejected, and what the raid lines lack.

    Lines are judged where they are read, so that copies are removed by small flags, not by their text.
    """
    line = F.col("line")
    raid = fx.is_raid_line(line)
    event = F.when(raid, F.struct(*parsed_columns(line)))
    lacking = {"no_time": event["event_ts"].isNull()}
    for name, column in (("no_ip", "ip"), ("no_map", "map_raw"), ("no_raid_id", "raid_id"), ("no_dc", "dc_name")):
        lacking[name] = F.coalesce(trim_unicode(event[column]), F.lit("")) == ""
    flags = {"raid_lines": raid, "rejected_lines": fx.has_ip_marker(line) & ~raid} | {n: raid & c for n, c in lacking.items()}
    version = F.coalesce(trim_unicode(F.get(F.split(line, "[|]", 3), F.lit(1))), F.lit(""))
    judged = lines.select("file_path", "line_no", version.alias("version"), *(c.alias(n) for n, c in flags.items())).distinct()
    return judged.groupBy("version").agg(F.count("*").alias("line_count"), *(F.count_if(n).alias(n) for n in flags))


def raid_line_filter(lines: DataFrame) -> DataFrame:
    """Raid lines: contain ``Ip:`` and ``Profileid:`` and have four ``|`` fields.

    The filter runs before de-duplication so only raid lines are shuffled.
    """
    return dedupe_lines(lines.filter(fx.is_raid_line(F.col("line"))))


def rejection(line: Column) -> Column:
    """The first raid test that a line with ``Ip:`` fails; null if it passes them or has no ``Ip:``."""
    failed = F.when(~fx.has_profile_marker(line), F.lit("no_profileid")).when(~fx.has_four_fields(line), F.lit("few_fields"))
    return F.when(fx.has_ip_marker(line), failed)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that mention ``Ip:`` but fail a raid test, with the first failed test."""
    rejected = lines.filter(rejection(F.col("line")).isNotNull())
    return dedupe_lines(rejected).select("file_path", "line_no", "line", rejection(F.col("line")).alias("reason"))


def message_fields(line: Column) -> dict[str, Column]:
    """The four message values of a raid line, keyed by output column name."""
    return {
        "ip": fx.field_value(line, *fx.IP_FIELD),
        "map_raw": fx.field_value(line, *fx.MAP_FIELD),
        "raid_id": fx.field_value(line, *fx.RAID_ID_FIELD),
        "sid": fx.field_value(line, *fx.SID_FIELD),
    }


def extract_message_fields(raid_lines: DataFrame) -> DataFrame:
    values = message_fields(F.col("line"))
    return raid_lines.select("file_path", "line_no", *[v.alias(k) for k, v in values.items()])


def parsed_columns(line: Column) -> list[Column]:
    """Typed event columns of one raid line; absent fields are null."""
    return _typed(line, fx.raid_message(line), fx.field_value(line, *fx.SID_FIELD))


def _typed(line: Column, message: Column, sid: Column) -> list[Column]:
    return [
        fx.event_time(line).alias("event_ts"),
        fx.message_value(message, *fx.IP_FIELD).alias("ip"),
        fx.message_value(message, *fx.MAP_FIELD).alias("map_raw"),
        fx.message_value(message, *fx.RAID_ID_FIELD).alias("raid_id"),
        fx.datacenter_name(sid).alias("dc_name"),
        fx.datacenter_code(sid).alias("dc_code"),
    ]


def raid_event(line: Column) -> Column:
    """The ``parsed_columns`` of a raid line as a struct; null for any other line.

    Within a condition Spark computes an expression anew wherever it is used. So what several
    columns need is put into an array of one element, and they are made from that element.
    """
    message = fx.raid_message(line)
    shared = F.struct(message.alias("message"), fx.message_value(message, *fx.SID_FIELD).alias("sid"))
    events = F.transform(F.array(shared), lambda of: F.struct(*_typed(line, of["message"], of["sid"])))
    return F.when(fx.is_raid_line(line), F.get(events, F.lit(0)))


def parse_raids(lines: DataFrame) -> DataFrame:
    """One typed event per distinct raid line, keyed by ``(file_path, line_no)``.

    Only raid lines (a cheap substring filter) are de-duplicated; parsing runs
    after that shuffle, so it is spread over all shuffle partitions whatever the
    input layout, and only the fields a caller keeps are parsed.
    """
    line = F.col("line")
    raid = dedupe_lines(lines.filter(fx.is_raid_line(line)).select("file_path", "line_no", "line"))
    return raid.select("file_path", "line_no", *parsed_columns(line))


def fill_defaults(parsed: DataFrame, now: dt.datetime) -> DataFrame:
    """Stored form: ``''`` for missing text, ``now`` for a missing time, file id and date.

    Accepts parsed events carrying either ``file_path`` or ``file_id``. If they have the column
    ``event_day``, it is the date, so that filters on the date reach the scan.
    """
    now_lit = F.lit(now).cast("timestamp_ntz")
    fid = file_id(F.col("file_path")) if "file_path" in parsed.columns else F.col("file_id")
    event_ts = F.coalesce(F.col("event_ts"), now_lit)
    day = F.col("event_day") if "event_day" in parsed.columns else F.to_date(event_ts)
    return parsed.select(
        fid.alias("file_id"),
        F.col("line_no").cast("long").alias("line_no"),
        event_ts.alias("event_ts"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("ip", "map_raw", "raid_id", "dc_code", "dc_name")],
        now_lit.alias("ingested_at"),
        F.col("event_ts").isNull().alias("ts_imputed"),
        day.alias("event_date"),
    ).select(*RAID_COLUMNS)


def stored_events(lines: DataFrame, now: dt.datetime, distinct: bool = True) -> DataFrame:
    """Raid events in stored form straight from lines.

    The file id replaces the path before the de-duplication shuffle; the lines are
    parsed after it (see ``parse_raids``). ``distinct=False`` skips de-duplication
    for lines read from files, whose line numbers are unique; they are parsed
    where they are read.
    """
    line = F.col("line")
    raid = lines.filter(fx.is_raid_line(line)).select(file_id(F.col("file_path")).alias("file_id"), "line_no", "line")
    if distinct:
        # Copies are equal in every column: a hash distinct with a map-side partial step.
        raid = raid.distinct()
    return fill_defaults(raid.select("file_id", "line_no", *parsed_columns(line)), now)


def imputed_timestamp_rows(lines: DataFrame) -> DataFrame:
    """Raid lines whose leading timestamp does not parse, with the raw text."""
    line = F.col("line")
    bad = lines.filter(fx.is_raid_line(line) & fx.event_time(line).isNull())
    return dedupe_lines(bad.select("file_path", "line_no", "line")).select(
        "file_path", "line_no", fx.timestamp_text(F.col("line")).alias("ts_text")
    )


def line_event_times(lines: DataFrame) -> DataFrame:
    """The time of each line, null if it has none.

    Times are taken before copies are removed, as each task holds the distinct rows of its input
    for that, and they take far less memory than the lines.
    """
    return dedupe_lines(lines.select("file_path", "line_no", fx.event_time(F.col("line")).alias("event_ts")))


def sid_datacenters(fields: DataFrame) -> DataFrame:
    """Distinct non-null server ids split into data-center name and code."""
    sids = fields.select("sid").filter(F.col("sid").isNotNull()).distinct()
    return sids.select(
        "sid", fx.datacenter_name(F.col("sid")).alias("dc_name"), fx.datacenter_code(F.col("sid")).alias("dc_code")
    )
