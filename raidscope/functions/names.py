"""Log file name rule."""

from __future__ import annotations

from pyspark.sql import Column

# Names ending in application.log or application_<digits>.log, any case, any prefix.
_APPLICATION_LOG = r"(?i)application(?:_[0-9]+)?\.log$"


def is_application_log(file_name: Column) -> Column:
    return file_name.rlike(_APPLICATION_LOG)
