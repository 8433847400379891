"""Fill the gaps of a series: one row for every step between its ends.

The plan never ships a series through one task.  Per series it aggregates the
two ends (one small row per series), generates that series' grid of times in
chunks of at most ``CHUNK`` steps (so a very long series becomes many rows of
bounded arrays, spread by the following exchange), and merges the grid with the
data by a union and a window partitioned on (keys, time): a grid row survives
only where no data row has the same key and time.  Rows off the grid, before a
given start or after a given end are never dropped, and NULL keys and NULL
times behave like any other value.

The ends are a min/max aggregate, which Catalyst may evaluate straight from the
input's source (min and max ignore duplicates), reading the key and time
columns a second time; in exchange a series holding a third of all rows is
reduced map-side and never funnelled through one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.functions.periods import (
    add_period,
    literal,
    partial_bounds,
    period,
    steps_between,
    subtract_period,
)
from kairos.operators._common import dtype_of, is_numeric, key_list, time_column

CHUNK = 4096


def time_spine(
    bounds: DataFrame,
    keys: Sequence[str],
    lo: Column,
    hi: Column,
    by: str,
    dtype: T.DataType,
    time_col: str,
) -> DataFrame:
    """For each row of ``bounds``, the times ``lo + k * by`` for k >= 0 up to ``hi``.

    Each time is computed from ``lo`` directly (never by repeated addition), so a
    monthly grid from a 31st stays on month ends and never drifts.
    """
    n = steps_between(lo, hi, by, dtype)
    b = bounds.select(*keys, lo.alias("__lo"), n.alias("__n")).where(F.col("__n") >= 0)
    b = b.withColumn("__c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("__n") / CHUNK).cast("long"))))
    first = F.col("__c") * F.lit(CHUNK)
    last = F.least(first + F.lit(CHUNK - 1), F.col("__n"))
    b = b.withColumn("__k", F.explode(F.sequence(first, last)))
    return b.select(*keys, add_period(F.col("__lo"), by, dtype, F.col("__k")).alias(time_col))


def series_bounds(df: DataFrame, time_col: str, keys: Sequence[str]) -> DataFrame:
    """Per series: first and last non-null time, as columns ``__lo`` and ``__hi``."""
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(*keys)
        .agg(F.min(time_col).alias("__lo"), F.max(time_col).alias("__hi"))
    )


def pad_by_time(
    df: DataFrame,
    time_col: str | None = None,
    by: str = "day",
    keys: "str | Iterable[str] | None" = (),
    pad_value=None,
    start=None,
    end=None,
    fill_cols: "Sequence[str] | None" = None,
) -> DataFrame:
    """Insert the missing steps of each series.

    The grid runs from ``start`` (a partial date such as ``"2022-01"``; else the
    series' first time) to ``end`` (covering its whole period; else the series'
    last time).  Inserted rows get ``pad_value`` in ``fill_cols`` (default: every
    numeric column that is not a key) and NULL elsewhere; existing rows, NULLs
    included, are returned unchanged.  Column order is kept.
    """
    t = time_column(df, time_col)
    dtype = dtype_of(df, t)
    ks = key_list(keys)
    period(by)
    bounds = series_bounds(df, t, ks)
    lo_lit, hi_excl = partial_bounds(start, end)
    lo = literal(lo_lit, dtype) if lo_lit is not None else F.col("__lo")
    if hi_excl is not None:
        hi_col = literal(hi_excl, dtype)
        hi = subtract_period(hi_col, "day", dtype) if isinstance(dtype, T.DateType) else hi_col - F.expr("INTERVAL 1 MICROSECOND")
    else:
        hi = F.col("__hi")
    grid = time_spine(bounds, ks, lo, hi, by, dtype, t).withColumn("__pad", F.lit(1))
    data = df.withColumn("__pad", F.lit(0))
    both = data.unionByName(grid, allowMissingColumns=True)
    has_data = F.min("__pad").over(Window.partitionBy(*ks, t))
    both = both.withColumn("__has", has_data).where((F.col("__pad") == 0) | (F.col("__has") == 1))
    if fill_cols is None:
        fill_cols = [f.name for f in df.schema.fields if f.name not in ks and f.name != t and is_numeric(f.dataType)]
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if pad_value is not None and f.name in fill_cols:
            c = F.when(F.col("__pad") == 1, F.lit(pad_value).cast(f.dataType)).otherwise(c).alias(f.name)
        out.append(c)
    return both.select(*out)
