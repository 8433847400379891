"""Statistics of the values in an array column, for use where a whole period's values are at hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Makes the median absolute deviation of normally distributed values their standard deviation.
MAD_SCALE = 1.4826


def median_of(values: Column) -> Column:
    """The median of an ascending array; the mean of the middle two when their number is even, NULL when there are none."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def mad_limit(values: Column, deviations: float = 3.0) -> Column:
    """Median plus ``deviations`` robust standard deviations of an ascending array; NULL when the values hardly differ.

    The robust deviation is the scaled median distance from the median.  It is 0 when over half of the values are equal.
    """
    middle = median_of(values)
    spread = median_of(F.array_sort(F.transform(values, lambda v: F.abs(v - middle))))
    return F.when(spread > 0, middle + deviations * MAD_SCALE * spread)
