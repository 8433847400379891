"""Aggregate a series by calendar period.

``summarise_by_time`` replaces each time with its bucket label and returns one
row per series key and non-empty bucket.  It is a single ``groupBy``: Spark
aggregates partially on the map side, shuffles one row per (key, bucket) and
partition, and finishes the aggregate after the exchange, so a hot key (one
series holding a third of the rows) is reduced locally before it moves.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kairos.functions.periods import bucket
from kairos.operators._common import dtype_of, key_list, named_columns, time_column


def summarise_by_time(
    df: DataFrame,
    aggs: "Mapping[str, Column] | Sequence[Column]",
    time_col: str | None = None,
    by: str = "day",
    keys: "str | Iterable[str] | None" = (),
    mode: str = "floor",
    week_start: str = "sunday",
) -> DataFrame:
    """One row per key and bucket, labelled by ``mode`` (floor, ceiling, round or end).

    ``aggs`` are any aggregate Columns, including a caller's own expressions or
    grouped pandas UDFs.  Rows with a NULL time form a NULL bucket.  The label
    keeps the time column's name and type.
    """
    t = time_column(df, time_col)
    label = bucket(F.col(t), by, dtype_of(df, t), mode, week_start).alias(t)
    return df.groupBy(*key_list(keys), label).agg(*named_columns(aggs))


def strict(agg: Column, value: Column) -> Column:
    """An aggregate that is NULL when any input value is NULL (strict missing-value propagation)."""
    return F.when(F.count(value) == F.count(F.lit(1)), agg)
