"""Time indexes: extract them, generate them per series, and extend them into the future.

Every generator works on a table of series keys, one index per key, so the same
code builds one index or a hundred thousand.  Times are always ``start + k *
step`` computed from ``k`` (never by repeated addition), so monthly indexes from
a 31st stay on month ends.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.functions.periods import (
    Period,
    add_period,
    epoch_seconds,
    literal,
    partial_date,
    period,
    steps_between,
)
from kairos.operators._common import dtype_of, key_list, time_column
from kairos.operators.pad import series_bounds, time_spine


def time_index(df: DataFrame, time_col: str | None = None, keys: "str | Iterable[str] | None" = ()) -> DataFrame:
    """The ``(keys, time)`` columns of a series: its time index."""
    t = time_column(df, time_col)
    return df.select(*key_list(keys), t)


def make_index(
    keys_df: DataFrame,
    start,
    by: str = "day",
    length: int | None = None,
    time_col: str = "date",
    dtype: T.DataType = T.DateType(),
    number_col: str | None = None,
) -> DataFrame:
    """For every row of ``keys_df``, an index of times from ``start``.

    ``start`` is a partial date (``"2011"``, ``"2011-01"``, ``"2011-01-01"``).
    With ``length`` the index has that many steps; without it, it fills the
    period that ``start`` names: the days of ``"2011-01"``, the quarters of
    ``"2011"``.  ``number_col`` adds the running number 1, 2, ... of each time.
    """
    first, named = partial_date(start)
    step = period(by)
    lo = literal(first, dtype)
    if length is not None:
        n = F.lit(length - 1).cast("long")
    else:
        end = add_period(lo, named, dtype)
        last = end - F.expr("INTERVAL 1 MICROSECOND") if not isinstance(dtype, T.DateType) else F.date_sub(end, 1)
        n = steps_between(lo, last, step, dtype)
    keys = keys_df.columns
    rows = keys_df.select(*keys, F.explode(F.sequence(F.lit(0).cast("long"), n)).alias("__k"))
    cols = [*keys, add_period(lo, step, dtype, F.col("__k")).alias(time_col)]
    if number_col:
        cols.append((F.col("__k") + 1).alias(number_col))
    return rows.select(*cols)


def infer_step(df: DataFrame, time_col: str, keys: "str | Iterable[str] | None" = ()) -> DataFrame:
    """Per series, its step as ``(keys, __unit, __step)``; unit is ``month``, ``day`` or ``second``.

    Months when every time falls on the same day of the month or every time is a
    month end (the step is then the commonest gap in months); otherwise the
    commonest gap in days (dates) or seconds (timestamps), the smaller on ties.
    Gaps come from one window per series over its time-ordered rows.
    """
    ks = key_list(keys)
    if not ks:
        return infer_step(df.withColumn("__all", F.lit(1)), time_col, ["__all"]).drop("__all")
    dtype = dtype_of(df, time_col)
    t = F.col(time_col)
    day = t if isinstance(dtype, T.DateType) else t.cast(T.TimestampNTZType()).cast(T.DateType())
    w = Window.partitionBy(*ks).orderBy(time_col)
    if isinstance(dtype, T.DateType):
        gap = F.datediff(t, F.lag(t).over(w)).cast("long")
    else:
        gap = epoch_seconds(t, dtype) - F.lag(epoch_seconds(t, dtype)).over(w)
    month_no = F.year(day) * 12 + F.month(day)
    month_gap = month_no - F.lag(month_no).over(w)
    rows = (
        df.where(t.isNotNull())
        .select(*ks, gap.alias("__gap"), month_gap.alias("__mgap"), F.dayofmonth(day).alias("__dom"), (day == F.last_day(day)).alias("__end"))
    )
    shape = rows.groupBy(*ks).agg(
        (F.countDistinct("__dom") == 1).alias("__same_dom"),
        F.min(F.col("__end").cast("int")).alias("__all_end"),
        F.min("__gap").alias("__min_gap"),
    )
    gaps = rows.where(F.col("__gap") > 0).groupBy(*ks, "__gap").agg(F.count(F.lit(1)).alias("__n"))
    commonest = gaps.groupBy(*ks).agg(F.max(F.struct(F.col("__n"), -F.col("__gap"))).alias("__g")).select(*ks, (-F.col("__g.col2")).alias("__common"))
    mgaps = rows.where(F.col("__mgap") > 0).groupBy(*ks, "__mgap").agg(F.count(F.lit(1)).alias("__n"))
    mcommon = mgaps.groupBy(*ks).agg(F.max(F.struct(F.col("__n"), -F.col("__mgap"))).alias("__g")).select(*ks, (-F.col("__g.col2")).alias("__mcommon"))
    out = shape.join(commonest, ks, "left").join(mcommon, ks, "left")
    day_unit = "day" if isinstance(dtype, T.DateType) else "second"
    monthly = (F.col("__same_dom") | (F.col("__all_end") == 1)) & F.col("__mcommon").isNotNull() & (F.col("__min_gap") >= 28 * (1 if day_unit == "day" else 86400))
    return out.select(
        *ks,
        F.when(monthly, F.lit("month")).otherwise(F.lit(day_unit)).alias("__unit"),
        F.when(monthly, F.col("__mcommon")).otherwise(F.col("__common")).alias("__step"),
    )


def _add_steps(last: Column, unit: Column, step: Column, k: Column, dtype: T.DataType) -> Column:
    months = add_period(last, Period(1, "month"), dtype, step * k)
    if isinstance(dtype, T.DateType):
        other = F.date_add(last, (step * k).cast("int"))
    else:
        other = add_period(last, Period(1, "second"), dtype, step * k)
    return F.when(unit == "month", months).otherwise(other)


def future_frame(
    df: DataFrame,
    time_col: str | None = None,
    keys: "str | Iterable[str] | None" = (),
    length_out: "str | int" = "1 month",
    by: "str | None" = None,
) -> DataFrame:
    """``(keys, time)`` rows after each series' last time; history is not returned.

    ``length_out`` is a duration (``"2 months"``: times t with last < t <= last +
    2 months, months clamping to month ends) or a number of steps.  The step is
    ``by`` when given, else inferred per series (see :func:`infer_step`); a series
    of one row, which has no gap to infer it from, gets steps of one day.
    """
    t = time_column(df, time_col)
    dtype = dtype_of(df, t)
    ks = key_list(keys)
    if not ks:
        # one series: a constant key keeps every step an equi-join
        return future_frame(df.withColumn("__all", F.lit(1)), t, ["__all"], length_out, by).drop("__all")
    last = df.where(F.col(t).isNotNull()).groupBy(*ks).agg(F.max(t).alias("__last"))
    if by is not None:
        p = period(by)
        if p.unit == "month":
            unit, step = "month", p.n
        elif isinstance(dtype, T.DateType) and not p.is_subday:
            unit, step = "day", p.n * (7 if p.unit == "week" else 1)
        else:
            unit, step = "second", p.seconds if p.is_subday else 86400 * p.n * (7 if p.unit == "week" else 1)
        steps = last.withColumn("__unit", F.lit(unit)).withColumn("__step", F.lit(step).cast("long"))
    else:
        inferred = infer_step(df, t, ks)
        unit, step = ("day", 1) if isinstance(dtype, T.DateType) else ("second", 86400)
        steps = last.join(inferred, ks, "left").select(
            *ks, "__last", F.coalesce("__unit", F.lit(unit)).alias("__unit"), F.coalesce("__step", F.lit(step).cast("long")).alias("__step")
        )
    unit, step, lastc = F.col("__unit"), F.col("__step"), F.col("__last")
    if isinstance(length_out, int):
        count = F.lit(length_out).cast("long")
    else:
        horizon_end = add_period(lastc, length_out, dtype)
        if isinstance(dtype, T.DateType):
            span_days = F.datediff(horizon_end, lastc).cast("long")
            by_days = F.floor(span_days / step).cast("long")
        else:
            span = epoch_seconds(horizon_end, dtype) - epoch_seconds(lastc, dtype)
            by_days = F.floor(span / step).cast("long")
        months = (F.year(horizon_end) * 12 + F.month(horizon_end)) - (F.year(lastc) * 12 + F.month(lastc))
        by_months = F.floor(months / step).cast("long")
        count = F.when(unit == "month", by_months).otherwise(by_days)
    rows = steps.where(step > 0).withColumn("__count", count).where(F.col("__count") >= 1)
    rows = rows.withColumn("__k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__count"))))
    out = rows.select(*ks, _add_steps(lastc, unit, step, F.col("__k"), dtype).alias(t), *( [] if isinstance(length_out, int) else [add_period(lastc, length_out, dtype).alias("__end")]))
    if not isinstance(length_out, int):
        out = out.where(F.col(t) <= F.col("__end")).drop("__end")
    return out


def extend_series(
    df: DataFrame,
    time_col: str,
    keys: Iterable[str],
    horizon: str,
    by: str = "day",
    type_col: str = "type",
    labels: tuple[str, str] = ("actual", "future"),
) -> DataFrame:
    """All rows of the series and, after each series' last time, its future rows, told apart by ``type_col``.

    Future times are ``last + k * by`` with ``last < t <= last + horizon``; their other columns are NULL.  The last
    row of a series also emits its future rows, so the history is read and shuffled once.
    """
    t, ks, dtype = time_col, list(keys), dtype_of(df, time_col)
    others = [c for c in df.columns if c not in ks and c != t]
    rows = df.withColumn("__last", F.max(t).over(Window.partitionBy(*ks)))
    rows = rows.withColumn("__rank", F.row_number().over(Window.partitionBy(*ks).orderBy(F.col(t).desc_nulls_last())))
    last, one = F.col("__last"), F.lit(1).cast("long")
    count = steps_between(last, add_period(last, horizon, dtype), by, dtype)
    empty = [F.lit(None).cast(dtype_of(df, c)).alias(c) for c in others]
    future = F.transform(
        F.sequence(one, F.greatest(count, one)),
        lambda k: F.struct(add_period(last, by, dtype, k).alias(t), *empty, F.lit(labels[1]).alias(type_col)),
    )
    own = F.array(F.struct(F.col(t).alias(t), *[F.col(c).alias(c) for c in others], F.lit(labels[0]).alias(type_col)))
    emits = F.when((F.col("__rank") == 1) & last.isNotNull() & (count >= 1), F.concat(own, future)).otherwise(own)
    return rows.select(*ks, F.explode(emits).alias("__e")).select(*ks, *[F.col(f"__e.{c}").alias(c) for c in (t, *others, type_col)])


def index_from_bounds(df: DataFrame, time_col: str, keys, by: str = "day") -> DataFrame:
    """Every step from each series' first to its last time: the index of its padded form."""
    t = time_col
    ks = key_list(keys)
    dtype = dtype_of(df, t)
    bounds = series_bounds(df, t, ks)
    return time_spine(bounds, ks, F.col("__lo"), F.col("__hi"), by, dtype, t)
