"""Missing-value profile of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None, nan_is_missing: bool = True) -> DataFrame:
    """``(feature, n_missing, pct_missing)``: NULLs per column and their share of rows.

    One aggregate over the table (partial per partition, a single tiny row after
    the exchange), then an unpivot of that row.  Floating-point NaN counts as
    missing unless ``nan_is_missing`` is false.  The share is 0 for an empty table.
    """
    cols = list(cols) if cols is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        miss = F.col(c).isNull()
        if nan_is_missing and isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(f"m{i}"))
    one = df.agg(*aggs)
    long = one.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("n")) for i, c in enumerate(cols)])).alias("p"),
    )
    return long.select(
        F.col("p.feature").alias("feature"),
        F.col("p.n").cast("long").alias("n_missing"),
        F.coalesce(F.try_divide(F.col("p.n").cast("double"), F.col("__rows").cast("double")), F.lit(0.0)).alias("pct_missing"),
    )
