"""Per-period values placed back on every row, and per-series standardisation.

``mutate_by_time`` computes aggregates over each (series, bucket) and keeps all
rows with their own times.  Two plans give the same answer:

* ``method="join"`` (default): aggregate by (keys, bucket) - partially on the
  map side - and join the small result back.  Adaptive execution broadcasts the
  aggregate when it is small and splits skewed partitions of the join, so one
  hot bucket never lands whole in one task.
* ``method="window"``: a window partitioned by (keys, bucket); one exchange, but
  each bucket is processed by one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kairos.functions.periods import bucket
from kairos.operators._common import dtype_of, key_list, time_column


def mutate_by_time(
    df: DataFrame,
    exprs: Mapping[str, Column],
    time_col: str | None = None,
    by: str = "day",
    keys: "str | Iterable[str] | None" = (),
    mode: str = "floor",
    week_start: str = "sunday",
    method: str = "join",
) -> DataFrame:
    """Add (or replace) one column per aggregate in ``exprs``, computed over each row's bucket."""
    t = time_column(df, time_col)
    ks = key_list(keys)
    label = bucket(F.col(t), by, dtype_of(df, t), mode, week_start)
    tagged = df.withColumn("__bucket", label)
    if method == "window":
        w = Window.partitionBy(*ks, "__bucket")
        return tagged.withColumns({name: e.over(w) for name, e in exprs.items()}).drop("__bucket")
    group = ks + ["__bucket"]
    stats = tagged.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(group)]).agg(
        *[e.alias(f"__v{j}") for j, e in enumerate(exprs.values())]
    )
    cond = F.lit(True)
    for i, k in enumerate(group):
        cond = cond & F.col(k).eqNullSafe(F.col(f"__k{i}"))
    joined = tagged.join(stats, cond, "left")
    index = {name: j for j, name in enumerate(exprs)}
    kept = [F.col(f"__v{index[c]}").alias(c) if c in index else F.col(c) for c in df.columns]
    added = [F.col(f"__v{j}").alias(name) for name, j in index.items() if name not in df.columns]
    return joined.select(*kept, *added)


def standardize(df: DataFrame, cols: Sequence[str], keys: "str | Iterable[str] | None" = ()) -> DataFrame:
    """Centre each column to mean 0 and scale to sample deviation 1 within each series.

    NULL for a constant series, told by its least and greatest value, and for a one-row series.  Means and
    deviations are computed by one partial aggregate and joined back, never by a
    window over a whole series.
    """
    ks = key_list(keys)
    src = df
    if not ks:
        # one series: a constant key gives a one-row statistics table to join
        src, ks = df.withColumn("__all", F.lit(1)), ["__all"]
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"__m_{c}"), F.stddev_samp(c).alias(f"__s_{c}"), (F.min(c) < F.max(c)).alias(f"__v_{c}")]
    stats = src.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(ks)]).agg(*aggs)
    joined = src.join(stats, [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(ks)], "left")
    out = []
    for c in df.columns:
        if c in cols:
            z = F.try_divide(F.col(c).cast("double") - F.col(f"__m_{c}"), F.col(f"__s_{c}"))
            out.append(F.when(F.col(f"__v_{c}"), z).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def apply_by_time(
    df: DataFrame,
    fn: Callable[[Column], Column],
    cols: Sequence[str],
    time_col: str | None = None,
    by: str = "month",
    keys: "str | Iterable[str] | None" = (),
    suffix: str = "_period",
) -> DataFrame:
    """Run the caller's function once per series, period and column, and put its result on the period's rows.

    ``fn`` gets an array column of the period's non-NULL values in ascending order and returns a column; a
    pandas UDF over arrays works as well.  Column ``c`` gives the new column ``c + suffix``.  A period's rows travel
    together, so the input is read and shuffled once; use it for series with a bounded number of rows per period.
    """
    t = time_column(df, time_col)
    ks = key_list(keys)
    label = bucket(F.col(t), by, dtype_of(df, t)).alias("__bucket")
    rest = [c for c in df.columns if c not in ks]
    periods = df.groupBy(*ks, label).agg(F.collect_list(F.struct(*rest)).alias("__rows"))
    results = {f"__f{i}": fn(F.sort_array(F.array_compact(F.col(f"__rows.{c}")))) for i, c in enumerate(cols)}
    rows = periods.withColumns(results).select(*ks, *results, F.explode("__rows").alias("__row"))
    kept = [F.col(c) if c in ks else F.col(f"__row.{c}").alias(c) for c in df.columns]
    return rows.select(*kept, *[F.col(f"__f{i}").alias(c + suffix) for i, c in enumerate(cols)])


def cap_by_time(
    df: DataFrame,
    limit: Callable[[Column], Column],
    cols: Sequence[str],
    time_col: str | None = None,
    by: str = "month",
    keys: "str | Iterable[str] | None" = (),
    count_col: str = "n_capped",
) -> DataFrame:
    """Lower every value above its period's limit to the limit, and count the lowered values of each row.

    ``limit`` is applied as in :func:`apply_by_time`; a NULL limit lowers nothing, and a NULL value stays NULL.
    """
    with_limits = apply_by_time(df, limit, cols, time_col, by, keys, "__limit")
    above = {c: F.coalesce(F.col(c) > F.col(f"{c}__limit"), F.lit(False)) for c in cols}
    out = [F.when(above[c], F.col(f"{c}__limit")).otherwise(F.col(c)).alias(c) if c in above else F.col(c) for c in df.columns]
    return with_limits.select(*out, sum(a.cast("int") for a in above.values()).alias(count_col))
