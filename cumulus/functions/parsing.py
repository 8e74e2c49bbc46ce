"""Parsers for the text columns of the raw feeds.

Every column of the feeds arrives as text.  These expressions turn it into
typed values inside the JVM (no Python UDFs), returning NULL instead of
failing on bad input, so that one malformed report never stops a job.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counts are read as decimals wide enough for any 64-bit integer part, so
# truncation toward zero happens on the exact written value.
COUNT_DECIMAL = "decimal(38,18)"

# Day columns of the wide feeds are named d_yyyy_MM_dd.
DAY_COLUMN_PATTERN = re.compile(r"^d_(\d{4})_(\d{2})_(\d{2})$")

_SHORT_YEAR = r"^\d{1,2}/\d{1,2}/\d{2}$"
_LONG_YEAR = r"^\d{1,2}/\d{1,2}/\d{4}$"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_UPDATE_SHORT = r"^\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{1,2}$"
_UPDATE_ISO = r"^\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}:\d{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_decimal(c: Column | str) -> Column:
    """Count text as an exact decimal: spaces trimmed; empty, NaN or junk -> NULL."""
    return F.trim(_col(c)).try_cast(COUNT_DECIMAL)


def count_value(c: Column | str) -> Column:
    """Count text as a long, truncated toward zero ("7.9" -> 7, "-7.9" -> -7).

    Casting text straight to an integer type rejects "7.0", so the value goes
    through a decimal first.  Junk, empty text and NaN give NULL.
    """
    return count_decimal(c).try_cast("long")


def report_date(c: Column | str) -> Column:
    """Month/day/year text as a date.

    Month and day may be padded or not; the year has four digits, or two
    read as 20yy.  Impossible dates (02/30/2020) and other text give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_SHORT_YEAR), F.try_to_date(c, "M/d/yy")).when(c.rlike(_LONG_YEAR), F.try_to_date(c, "M/d/yyyy"))


def update_time(c: Column | str) -> Column:
    """Publication time of a report as a timestamp without time zone.

    Accepted forms: M/d/yy H:mm (year 20yy), yyyy-MM-ddTHH:mm:ss and
    yyyy-MM-dd HH:mm:ss, padding optional.  Impossible dates or times and
    other text give NULL.  No time zone is applied, so the order of two
    publication times never depends on the session's zone.

    A cheap character test picks the one form a value can have, its shape
    is checked once, and the text is rewritten to ISO form for Spark's own
    timestamp cast; no value is tried against several formats.
    """
    c = _col(c)
    parts = F.split(c, "[/ :]")
    short_as_iso = F.concat_ws(
        "",
        F.lit("20"), parts.getItem(2), F.lit("-"), parts.getItem(0), F.lit("-"), parts.getItem(1),
        F.lit(" "), parts.getItem(3), F.lit(":"), parts.getItem(4), F.lit(":00"),
    )
    return F.when(
        c.contains("/") & c.rlike(_UPDATE_SHORT), short_as_iso.try_cast("timestamp_ntz")
    ).when(c.contains("-") & c.rlike(_UPDATE_ISO), F.translate(c, "T", " ").try_cast("timestamp_ntz"))


def latitude(c: Column | str) -> Column:
    """Coordinate text as a double; NULL when NULL or not written as a plain number."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or only white space (NULL stays NULL)."""
    return ~_col(c).rlike(r"\S")


def day_column_date(name: str) -> _dt.date | None:
    """The date a wide-feed column stands for, or None if it is not a day column."""
    m = DAY_COLUMN_PATTERN.match(name)
    if not m:
        return None
    try:
        return _dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def day_name_to_date(c: Column | str) -> Column:
    """Day-column name (d_yyyy_MM_dd) to its date, as a column expression."""
    return F.try_to_date(F.substring(_col(c), 3, 10), "yyyy_MM_dd")
