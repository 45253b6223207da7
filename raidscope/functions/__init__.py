"""Column expressions: pure, JVM-side building blocks for the operators.

Every function here takes and returns ``pyspark.sql.Column`` objects, so they
stay inside whole-stage code generation and work on batch and streaming frames
alike.
"""

from raidscope.functions.text import file_id, strip_bom, trim_unicode
from raidscope.functions.fields import (
    datacenter_code,
    datacenter_name,
    event_time,
    field_value,
    has_ip_marker,
    has_profile_marker,
    has_four_fields,
    is_raid_line,
    timestamp_text,
)
from raidscope.functions.location import city_code, country_code
from raidscope.functions.labels import pct_label, share_pct, size_label
from raidscope.functions.names import is_application_log

__all__ = [
    "city_code",
    "country_code",
    "datacenter_code",
    "datacenter_name",
    "event_time",
    "field_value",
    "file_id",
    "has_four_fields",
    "has_ip_marker",
    "has_profile_marker",
    "is_application_log",
    "is_raid_line",
    "pct_label",
    "share_pct",
    "size_label",
    "strip_bom",
    "timestamp_text",
    "trim_unicode",
]
