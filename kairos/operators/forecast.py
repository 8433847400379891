"""Linear trend with weekday effects: fit, score, and history beside forecast.

The least-squares fit of ``y ~ t + weekday`` needs no solver.  By the
Frisch-Waugh theorem the slope is ``sum_w Sxy[w] / sum_w Sxx[w]`` over
within-weekday centred sums, and the prediction for a time of weekday ``w`` is
``mean_y[w] + slope * (t - mean_t[w])``.  So the model is one partial aggregate
per (series, weekday) - at most seven rows per series - and scoring is an
equi-join on (series, weekday).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kairos.functions.scalars import time_as_number, weekday_number
from kairos.operators._common import dtype_of, key_list, time_column
from kairos.operators.index import extend_series


def weekday_moments(df: DataFrame, value_col: str, time_col: str, keys: list[str]) -> DataFrame:
    """Per (keys, weekday): fit moments over rows with a value, and the latest time over all rows.

    One partial aggregate; ``__last`` lets a forecast find each series' end
    without another pass over the history.
    """
    tt = time_as_number(F.col(time_col), dtype_of(df, time_col))
    # rows without a time contribute no fit rows; keeping them (instead of filtering)
    # leaves the history's plan unchanged, so a caller that also outputs the
    # history shares its exchanges instead of computing it twice
    y = F.when(F.col(time_col).isNotNull(), F.col(value_col).cast("double"))
    rows = df.select(
        *keys, weekday_number(F.col(time_col)).alias("weekday"), F.col(time_col).alias("__time"),
        F.when(y.isNotNull(), tt).alias("__t"), y.alias("__y"),
    )
    per_day = rows.groupBy(*keys, "weekday").agg(
        F.count("__y").alias("n"),
        F.avg("__t").alias("mean_t"),
        F.avg("__y").alias("mean_y"),
        F.regr_sxx("__y", "__t").alias("__sxx"),
        F.regr_sxy("__y", "__t").alias("__sxy"),
        F.max("__time").alias("__last"),
    )
    # at most seven rows per series: the pooled slope is a window over tiny groups
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(1))
    fitted = per_day.withColumn("slope", F.when(F.sum("__sxx").over(w) != 0, F.try_divide(F.sum("__sxy").over(w), F.sum("__sxx").over(w))))
    return fitted.withColumn("__last", F.max("__last").over(w))


def trend_fit(df: DataFrame, value_col: str, time_col: str | None = None, keys: "str | Iterable[str] | None" = ()) -> DataFrame:
    """``(keys, weekday, n, mean_t, mean_y, slope)`` fitted on rows with a non-null value.

    ``t`` is seconds since 1970-01-01 and ``weekday`` runs from 1 (Sunday) to 7.
    The slope is shared by a series' weekdays and NULL when ``sum Sxx`` is 0.
    """
    t = time_column(df, time_col)
    ks = key_list(keys)
    moments = weekday_moments(df, value_col, t, ks)
    return moments.where(F.col("n") > 0).select(*ks, "weekday", "n", "mean_t", "mean_y", "slope")


def forecast(
    history: DataFrame,
    value_col: str,
    time_col: str | None = None,
    keys: "str | Iterable[str] | None" = (),
    horizon: str = "2 months",
    by: str = "day",
    type_col: str = "type",
) -> DataFrame:
    """History as ``actual`` and a trend-plus-weekday forecast after each series' end as ``prediction``.

    Future times are ``last + k * by`` with ``last < t <= last + horizon``.  The
    prediction for weekday ``w`` is ``mean_y[w] + slope * (t - mean_t[w])``, with
    the slope pooled over the weekdays' centred sums; NULL for a weekday without
    fit rows or a zero ``sum Sxx``.

    Plan: the history is read once and partitioned once by series.  Each
    series' last row also emits its future rows (a generator, so no join), and
    the per-weekday means and the pooled sums are windows over that same
    partitioning, so the history is never recomputed for the model or the ends.
    """
    t = time_column(history, time_col)
    ks = key_list(keys)
    one = not ks
    src = history.withColumn("__all", F.lit(1)) if one else history
    part = ["__all"] if one else ks
    dtype = dtype_of(history, t)
    series = Window.partitionBy(*part)
    rows = src.select(*part, t, F.col(value_col).cast("double").alias(value_col))
    rows = extend_series(rows, t, part, horizon, by, type_col, ("actual", "prediction"))

    fit_y = F.when((F.col(type_col) == "actual") & F.col(t).isNotNull(), F.col(value_col))
    tt = time_as_number(F.col(t), dtype)
    rows = rows.withColumn("__wd", weekday_number(F.col(t))).withColumn("__fy", fit_y).withColumn("__ft", F.when(fit_y.isNotNull(), tt))
    day = Window.partitionBy(*part, "__wd")
    rows = rows.withColumn("__mt", F.avg("__ft").over(day)).withColumn("__my", F.avg("__fy").over(day))
    dt_, dy = F.col("__ft") - F.col("__mt"), F.col("__fy") - F.col("__my")
    rows = rows.withColumn("__sxx", F.sum(dt_ * dt_).over(series)).withColumn("__sxy", F.sum(dt_ * dy).over(series))
    slope = F.when(F.col("__sxx") != 0, F.try_divide(F.col("__sxy"), F.col("__sxx")))
    prediction = F.col("__my") + slope * (tt - F.col("__mt"))
    value = F.when(F.col(type_col) == "actual", F.col(value_col)).otherwise(prediction)
    return rows.select(*ks, t, value.alias(value_col), type_col)


def trend_predict(
    future: DataFrame,
    model: DataFrame,
    time_col: str | None = None,
    keys: "str | Iterable[str] | None" = (),
    prediction_col: str = "prediction",
) -> DataFrame:
    """Score rows from their time alone; NULL for a weekday unseen in fitting."""
    t = time_column(future, time_col)
    ks = key_list(keys)
    tt = time_as_number(F.col(t), dtype_of(future, t))
    tagged = future.withColumn("__wd", weekday_number(F.col(t))).withColumn("__t", tt)
    m = model.select(*[F.col(k).alias(f"__mk{i}") for i, k in enumerate(ks)], F.col("weekday").alias("__mwd"), "mean_t", "mean_y", "slope")
    cond = F.col("__wd") == F.col("__mwd")
    for i, k in enumerate(ks):
        cond = cond & (F.col(k) == F.col(f"__mk{i}"))
    joined = tagged.join(m, cond, "left")
    pred = F.col("mean_y") + F.col("slope") * (F.col("__t") - F.col("mean_t"))
    return joined.select(*future.columns, pred.alias(prediction_col))


def actual_and_forecast(
    history: DataFrame,
    value_col: str,
    future_predictions: DataFrame,
    prediction_col: str = "prediction",
    time_col: str | None = None,
    keys: "str | Iterable[str] | None" = (),
    type_col: str = "type",
) -> DataFrame:
    """History as ``actual`` and predictions as ``prediction`` in one table of (keys, t, value, type)."""
    t = time_column(history, time_col)
    ks = key_list(keys)
    actual = history.select(*ks, t, F.col(value_col).cast("double").alias(value_col), F.lit("actual").alias(type_col))
    pred = future_predictions.select(
        *ks, t, F.col(prediction_col).cast("double").alias(value_col), F.lit("prediction").alias(type_col)
    )
    return actual.unionByName(pred)
