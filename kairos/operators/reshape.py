"""Column selection, slicing by time, reshaping and appending."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kairos.functions.periods import literal, partial_bounds
from kairos.operators._common import dtype_of, time_column


def filter_by_time(df: DataFrame, start=None, end=None, time_col: str | None = None) -> DataFrame:
    """Rows from ``start`` up to the end of ``end``'s period; bounds are partial dates.

    ``("2019-12", "2019-12")`` keeps all of December.  The comparison is on the
    raw column against typed literals, so Spark pushes it into the Parquet scan.
    """
    t = time_column(df, time_col)
    dtype = dtype_of(df, t)
    lo, hi = partial_bounds(start, end)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(t) >= literal(lo, dtype))
    if hi is not None:
        cond = cond & (F.col(t) < literal(hi, dtype))
    return df.where(cond)


def select_by_pattern(df: DataFrame, first: str | None = None, last: str | None = None, contains: str | None = None) -> DataFrame:
    """Columns from ``first`` to ``last`` by position (inclusive), or those containing a text."""
    cols = df.columns
    if first is not None or last is not None:
        i = cols.index(first) if first is not None else 0
        j = cols.index(last) if last is not None else len(cols) - 1
        cols = cols[i : j + 1]
    if contains is not None:
        cols = [c for c in cols if contains in c]
    return df.select(*cols)


def column_range(df: DataFrame, first: str, last: str) -> list[str]:
    """Names of the columns from ``first`` to ``last`` by position, both included."""
    cols = df.columns
    return cols[cols.index(first) : cols.index(last) + 1]


def mutate_across(df: DataFrame, cols: Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one column function to several columns in place, keeping column order."""
    return df.withColumns({c: fn(F.col(c)) for c in cols})


def pivot_longer(
    df: DataFrame,
    cols: Sequence[str],
    ids: Sequence[str] | None = None,
    names_to: str = "name",
    values_to: str = "value",
) -> DataFrame:
    """Wide to long: one row per input row and column in ``cols``; NULL values kept."""
    ids = [c for c in df.columns if c not in cols] if ids is None else list(ids)
    return df.unpivot(ids, list(cols), names_to, values_to)


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Append a constant column."""
    return df.withColumn(name, F.lit(value))


def bind_rows(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates; missing columns become NULL."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
