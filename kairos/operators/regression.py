"""Least squares with several predictors, one fit per series.

Means and centred products come from one partial aggregate, so a series may be spread over
all tasks.  The few numbers that remain per series are solved by elimination in
plain column arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.operators._common import key_list

#: A predictor of which the others leave less than this share of the variance unexplained counts as dependent on them.
DEPENDENT = 1e-10


def least_squares(
    df: DataFrame, y: str, xs: Sequence[str], keys: "str | Iterable[str] | None" = (), min_rows: int | None = None
) -> DataFrame:
    """``(keys, n, intercept, b_<x> ..., r_squared)``: the fit of y on all ``xs`` together, with an intercept.

    Rows with a NULL in any of these columns don't count.  The coefficients and r_squared are NULL when there are fewer than
    ``min_rows`` rows (by default two more than predictors), when a column is constant, or when the predictors are linearly
    dependent.
    """
    ks = key_list(keys)
    least = len(xs) + 2 if min_rows is None else min_rows
    p = len(xs)
    columns = [f"__{i}" for i in range(p + 1)]
    rows = df.select(*ks, *[F.col(c).cast("double").alias(name) for name, c in zip(columns, [*xs, y], strict=True)])
    rows = rows.na.drop("any", subset=columns)
    aggs = [F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"__m{i}") for i, c in enumerate(columns)]]
    aggs += [F.covar_pop(columns[i], columns[j]).alias(f"__s{i}_{j}") for i in range(p + 1) for j in range(i, p + 1)]
    aggs += [(F.min(c) < F.max(c)).alias(f"__v{i}") for i, c in enumerate(columns)]
    fit = rows.groupBy(*ks).agg(*aggs)
    usable = F.col("n") >= least
    for i in range(p + 1):
        usable = usable & F.col(f"__v{i}")

    # correlations, so that the size of a predictor doesn't matter; then eliminate one predictor after the other
    scale = {i: F.sqrt(F.col(f"__s{i}_{i}")) for i in range(p + 1)}
    fit = fit.withColumns(
        {
            f"__r0_{i}_{j}": F.when(usable, F.try_divide(F.col(f"__s{i}_{j}"), scale[i] * scale[j]))
            for i in range(p + 1)
            for j in range(i, p + 1)
        }
    )
    for k in range(p):
        pivot = F.when(F.col(f"__r{k}_{k}_{k}") > DEPENDENT, F.col(f"__r{k}_{k}_{k}"))
        fit = fit.withColumns(
            {
                f"__r{k + 1}_{i}_{j}": F.col(f"__r{k}_{i}_{j}") - F.col(f"__r{k}_{k}_{i}") * F.col(f"__r{k}_{k}_{j}") / pivot
                for i in range(k + 1, p + 1)
                for j in range(i, p + 1)
            }
        )
    for k in reversed(range(p)):
        known = sum((F.col(f"__r{k}_{k}_{j}") * F.col(f"__b{j}") for j in range(k + 1, p)), F.lit(0.0))
        # the last remainder is NULL if any pivot was too small
        solved = (F.col(f"__r{k}_{k}_{p}") - known) / F.when(F.col(f"__r{k}_{k}_{k}") > DEPENDENT, F.col(f"__r{k}_{k}_{k}"))
        fit = fit.withColumn(f"__b{k}", F.when(F.col(f"__r{p}_{p}_{p}").isNotNull(), solved))
    slopes = {i: F.col(f"__b{i}") * scale[p] / scale[i] for i in range(p)}
    intercept = F.col(f"__m{p}") - sum((slopes[i] * F.col(f"__m{i}") for i in range(1, p)), slopes[0] * F.col("__m0"))
    r_squared = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - F.col(f"__r{p}_{p}_{p}")))
    return fit.select(
        *ks,
        "n",
        intercept.alias("intercept"),
        *[slopes[i].alias(f"b_{x}") for i, x in enumerate(xs)],
        F.when(F.col(f"__r{p}_{p}_{p}").isNotNull(), r_squared).alias("r_squared"),
    )
