"""Raid-line recognition and field extraction as native column expressions.

A log line reads ``timestamp|version|level|module|message``. A raid line's message
holds ``Key: value`` pairs after a ``Profileid:`` marker; only the timestamp and
the ``Ip``, ``Location``, ``shortId`` and ``Sid`` values are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from raidscope.functions.text import strip_bom, trim_unicode

# Substrings that mark a raid line (all case-sensitive).
IP_MARKER = "Ip:"
PROFILE_MARKER = "Profileid:"

# Field start markers and the character that ends each value.
IP_FIELD = ("Ip: ", ",")
MAP_FIELD = ("Location: ", ",")
SID_FIELD = ("Sid: ", ",")
RAID_ID_FIELD = ("shortId: ", "'")

# At least three '|' characters, that is, four or more '|'-separated fields.
_FOUR_FIELDS = r"^(?:[^|]*\|){3}"

# ISO-style wall-clock timestamps: date, space or T, time, up to six fraction digits.
_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?$"

# Server id prefix: upper-case letters, '-', upper-case letters, then the digits.
_SID_PREFIX = r"^([A-Z]+-[A-Z]+)([0-9]+)"


def has_ip_marker(line: Column) -> Column:
    return line.contains(IP_MARKER)


def has_profile_marker(line: Column) -> Column:
    return line.contains(PROFILE_MARKER)


def has_four_fields(line: Column) -> Column:
    return line.rlike(_FOUR_FIELDS)


def is_raid_line(line: Column) -> Column:
    """The three raid tests, cheapest first so generated code short-circuits."""
    return has_ip_marker(line) & has_profile_marker(line) & has_four_fields(line)


def _after(text: Column, marker: str) -> Column:
    """What follows the first ``marker``; null without one."""
    return F.get(F.split(text, marker, 2), F.lit(1))


def raid_message(line: Column) -> Column:
    """The part of a raid line that holds its values: what follows ``Profileid:``."""
    return _after(line, PROFILE_MARKER)


def message_value(message: Column, marker: str, stop: str) -> Column:
    """Trimmed text after the first ``marker`` of a raid message, up to ``stop`` or the end.

    Null when the marker is absent; ``''`` when it is followed by nothing.
    """
    return trim_unicode(F.substring_index(_after(message, marker), stop, 1))


def field_value(line: Column, marker: str, stop: str) -> Column:
    """The ``message_value`` of a whole line."""
    return message_value(raid_message(line), marker, stop)


def timestamp_text(line: Column) -> Column:
    """The raw text before the first ``|`` (the whole line without one)."""
    return F.substring_index(line, "|", 1)


def event_time(line: Column) -> Column:
    """Leading timestamp as ``timestamp_ntz``; null unless it is a valid ISO-style time."""
    head = trim_unicode(strip_bom(timestamp_text(line)))
    return F.when(head.rlike(_TIMESTAMP_SHAPE), head.try_cast("timestamp_ntz"))


def datacenter_name(sid: Column) -> Column:
    """``DE-FRM03G002_x`` gives ``DE-FRM``; null when the id does not match."""
    return F.nullif(F.regexp_extract(sid, _SID_PREFIX, 1), F.lit(""))


def datacenter_code(sid: Column) -> Column:
    """``DE-FRM03G002_x`` gives ``03`` (leading zeros kept); null without a match."""
    return F.nullif(F.regexp_extract(sid, _SID_PREFIX, 2), F.lit(""))
