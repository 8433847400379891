"""Scalar column functions used across the time-series jobs.

All are built-in Spark expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.functions.periods import epoch_seconds

def parse_hour(text: Column) -> Column:
    """Parse hour text (``2019050813`` or ``2019-05-08-13``) to a timestamp without time zone.

    Surrounding blanks are ignored.  Anything else, and impossible times such as
    February 30 or hour 24, give NULL.  The form is checked by length and by
    deleting the ASCII digits (what remains must be nothing or three dashes in
    place), which is much cheaper per row than a regular expression; fields are
    then read at fixed positions.
    """
    t = F.trim(text)
    size = F.length(t)
    rest = F.translate(t, "0123456789", "")
    compact = (size == 10) & (rest == "")
    dashed = (
        (size == 13)
        & (rest == "---")
        & (F.substring(t, 5, 1) == "-")
        & (F.substring(t, 8, 1) == "-")
        & (F.substring(t, 11, 1) == "-")
    )

    def field(compact_at: int, dashed_at: int, width: int) -> Column:
        return F.when(dashed, F.substring(t, dashed_at, width)).otherwise(F.substring(t, compact_at, width)).cast("int")

    stamp = F.try_make_timestamp_ntz(
        field(1, 1, 4), field(5, 6, 2), field(7, 9, 2), field(9, 12, 2), F.lit(0), F.lit(0).cast("decimal(8,6)")
    )
    return F.when(compact | dashed, stamp)


def log1p(c: Column) -> Column:
    """log(1 + x) as a double; NULL for x <= -1."""
    return F.log1p(c.cast("double"))


def time_as_number(c: Column, dtype: T.DataType = T.TimestampNTZType()) -> Column:
    """A date or time as seconds since 1970-01-01, for use as a trend regressor."""
    return epoch_seconds(c, dtype).cast("double")


def weekday_number(c: Column) -> Column:
    """Weekday as 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(c)


def weekday_label(c: Column) -> Column:
    """Weekday as a short English label (Sun, Mon, ...)."""
    return F.date_format(c.cast(T.DateType()), "E")


def nan_to_null(c: Column) -> Column:
    """Turn floating-point NaN into NULL, leaving other values as they are."""
    return F.when(~F.isnan(c), c)
