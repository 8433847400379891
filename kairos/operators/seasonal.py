"""Estimate missing values from the same point of neighbouring weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kairos.functions.arrays import median_of
from kairos.functions.scalars import time_as_number
from kairos.operators._common import dtype_of

WEEK = 7 * 24 * 3600


def seasonal_estimates(
    df: DataFrame, measures: Sequence[str], time_col: str, keys: Sequence[str], suffix: str = "_estimate", reach: int = 4, cycle: int = WEEK
) -> DataFrame:
    """Add a column per measure with an estimate where the measure is NULL, and NULL where it isn't.

    The estimate is the median of the series' measured values exactly 1 to ``reach`` cycles before and after; NULL without any.
    Estimates never rest on other estimates.  ``cycle`` is in seconds.  A row must be there to get an estimate, so pad
    the series first; rows without a time get none.  Each series is spread over as many groups as a cycle has steps.
    """
    seconds = time_as_number(F.col(time_col), dtype_of(df, time_col)).cast("long")
    same_point = Window.partitionBy(*keys, F.pmod(seconds, F.lit(cycle))).orderBy(seconds).rangeBetween(-reach * cycle, reach * cycle)

    def estimate(measure: str) -> Column:
        around = F.collect_list(F.col(measure).cast("double")).over(same_point)  # leaves out NULLs, so this row too where it counts
        return F.when(F.col(measure).isNull() & F.col(time_col).isNotNull(), median_of(F.array_sort(around)))

    return df.select("*", *[estimate(m).alias(f"{m}{suffix}") for m in measures])
