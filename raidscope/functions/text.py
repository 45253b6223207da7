"""Generic text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab, LF, VT, FF, CR, space, NEL, NBSP,
# Ogham space, U+2000 to U+200A, line and paragraph separators, narrow NBSP,
# medium mathematical space and ideographic space. Spark's trim() removes only spaces.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (a plain string trim, no regex)."""
    return F.btrim(c, F.lit(UNICODE_WHITE_SPACE))


def strip_bom(c: Column) -> Column:
    """Remove one leading U+FEFF byte-order mark."""
    return F.when(c.startswith("\ufeff"), c.substr(F.lit(2), F.length(c))).otherwise(c)


def without_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def file_id(path: Column) -> Column:
    """Stable file identity: lower-case hex MD5 of the UTF-8 path."""
    return F.md5(path)
