"""Autocorrelation, partial autocorrelation and cross-correlation by lag.

For a target ``x`` and predictor ``y``, each centred on its own series mean,
``ccf(k) = sum_i x[i+k] * y[i] / sqrt(sum x^2 * sum y^2)``: a positive lag means
the predictor leads.  The autocorrelation is the case ``y = x``; the partial
autocorrelation follows from it by Durbin's recursion.  Lags count rows of the
time-ordered series.

Plan: one exchange partitions the rows by series; a window gives each series'
mean, and a second window over the same partitioning, whose bounded sliding frame holds the
previous ``max_lag`` rows, every lagged product is formed from it, and the
products are summed per (series, lag) with no further exchange, since the rows
are already partitioned by series.  Only ``n`` rows per series are shuffled,
never ``n * (max_lag + 1)``.  The series are aggregated daily or
weekly series, so one series is a bounded number of rows.  The Durbin recursion
runs on the at most ``max_lag + 1`` correlations of a series as an SQL
higher-order function, inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kairos.operators._common import key_list, time_column

MAX_LAG = 60


def _centred(df: DataFrame, cols: Sequence[str], time_col: str, keys: list[str]) -> DataFrame:
    """Complete rows, each value centred on its series mean, with the series length ``__n``.

    A series is constant when its least and greatest value are equal; its centred
    values are then exactly 0, which rounding of the mean wouldn't give.

    The means come from a window over the series, on the same partitioning as
    the lag frame that follows, so the input is shuffled once and read once.
    """
    clean = df.where(F.col(time_col).isNotNull())
    for c in cols:
        clean = clean.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
    whole = Window.partitionBy(*keys)
    return clean.select(
        *keys,
        time_col,
        F.count(F.lit(1)).over(whole).alias("__n"),
        *[
            F.when(F.min(c).over(whole) == F.max(c).over(whole), F.lit(0.0))
            .otherwise(F.col(c).cast("double") - F.avg(F.col(c).cast("double")).over(whole))
            .alias(f"__c{j}")
            for j, c in enumerate(cols)
        ],
    )


def _lag_arrays(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    time_col: str,
    keys: list[str],
    max_lag: int,
) -> tuple[DataFrame, dict[str, int]]:
    """One row per series: ``__n`` and, per predictor, ``__a<j>`` = its correlations at lags 0..n-1 (at most max_lag).

    Each row gathers the centred values of the ``max_lag`` rows before it with a
    bounded sliding frame, forms its lagged products, and the products are summed
    per (series, lag) - partially, with no further exchange, since the window
    already partitioned the rows by series.
    """
    cols = [target, *[p for p in predictors if p != target]]
    index = {c: j for j, c in enumerate(cols)}
    cen = _centred(df, cols, time_col, keys)
    frame = Window.partitionBy(*keys).orderBy(time_col).rowsBetween(-max_lag, 0)
    recent = F.collect_list(F.struct(*[F.col(f"__c{j}").alias(f"c{j}") for j in range(len(cols))])).over(frame)
    hist = cen.withColumn("__h", recent)
    # each neighbour in the frame becomes one row (a code-generated generator, no
    # per-element lambda); its lag is its distance from the end of the frame
    pairs = hist.select(
        *keys, "__n", *[F.col(f"__c{j}") for j in range(len(cols))], F.size("__h").alias("__size"), F.posexplode("__h").alias("__p", "__e")
    )
    pairs = pairs.withColumn("__k", F.col("__size") - 1 - F.col("__p"))
    x = F.col("__c0")
    sums = pairs.groupBy(*keys, "__k").agg(
        F.first("__n").alias("__n"),
        *[F.sum(x * F.col(f"__e.c{index[p]}")).alias(f"p{index[p]}") for p in predictors],
        *[F.sum(F.when(F.col("__k") == 0, F.col(f"__c{j}") * F.col(f"__c{j}"))).alias(f"s{j}") for j in range(len(cols))],
    )
    # at most max_lag + 1 entries per series: a bounded list
    entry = F.struct(F.col("__k").alias("k"), *[F.col(f"p{index[p]}") for p in predictors], *[F.col(f"s{j}") for j in range(len(cols))])
    per_series = sums.groupBy(*keys).agg(F.first("__n").alias("__n"), F.sort_array(F.collect_list(entry)).alias("__l"))
    arrays = []
    for p in predictors:
        j = index[p]
        corr = f"transform(__l, e -> try_divide(e.p{j}, sqrt(__l[0].s0 * __l[0].s{j})))"
        arrays.append(F.expr(corr).alias(f"__a{j}"))
    return per_series.select(*keys, "__n", *arrays), index


def lagged_products(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    time_col: str | None = None,
    keys: "str | Iterable[str] | None" = (),
    max_lag: int = MAX_LAG,
) -> DataFrame:
    """Per series and lag: ``n`` and ``ccf_<predictor>`` for each predictor.

    Rows with a NULL (or NaN) in the target or a predictor are dropped first.
    Lags run from 0 to ``min(max_lag, n - 1)``; a constant series gives NULL.
    """
    t = time_column(df, time_col)
    ks = key_list(keys)
    one = not ks
    if one:
        df, ks = df.withColumn("__all", F.lit(1)), ["__all"]
    wide, index = _lag_arrays(df, target, predictors, t, ks, max_lag)
    zipped = F.arrays_zip(*[F.col(f"__a{index[p]}").alias(f"ccf_{p}") for p in predictors])
    out = wide.select(*ks, "__n", F.posexplode(zipped).alias("lag", "__e"))
    result = out.select(
        *ks, F.col("__n").alias("n"), F.col("lag").cast("int").alias("lag"), *[F.col(f"__e.ccf_{p}").alias(f"ccf_{p}") for p in predictors]
    )
    return result.drop("__all") if one else result


def acf_pacf(
    df: DataFrame,
    value_col: str,
    time_col: str | None = None,
    keys: "str | Iterable[str] | None" = (),
    max_lag: int = MAX_LAG,
    predictors: Sequence[str] = (),
) -> DataFrame:
    """``(keys, lag, acf, pacf, band, ccf_<predictor>...)`` with ``band = 2 / sqrt(n)``.

    The partial autocorrelations are computed from the series' autocorrelation
    array on the same row, so the input is read once.
    """
    t = time_column(df, time_col)
    ks = key_list(keys)
    one = not ks
    if one:
        df, ks = df.withColumn("__all", F.lit(1)), ["__all"]
    preds = [value_col, *predictors]
    wide, index = _lag_arrays(df, value_col, preds, t, ks, max_lag)
    wide = wide.withColumn("__pacf", pacf_from_array("__a0"))
    zipped = F.arrays_zip(
        F.col("__a0").alias("acf"), F.col("__pacf").alias("pacf"), *[F.col(f"__a{index[p]}").alias(f"ccf_{p}") for p in predictors]
    )
    out = wide.select(*ks, "__n", F.posexplode(zipped).alias("lag", "__e"))
    result = out.select(
        *ks,
        F.col("lag").cast("int").alias("lag"),
        F.col("__e.acf").alias("acf"),
        F.col("__e.pacf").alias("pacf"),
        (F.lit(2.0) / F.sqrt(F.col("__n").cast("double"))).alias("band"),
        *[F.col(f"__e.ccf_{p}").alias(f"ccf_{p}") for p in predictors],
    )
    return result.drop("__all") if one else result


def pacf_from_array(col_name: str) -> Column:
    """Durbin's recursion on the array column ``col_name`` of autocorrelations (lag 0 first).

    NULL at every lag where the autocorrelations are NULL, as they are for a constant series.
    """
    r = col_name
    k_terms = "if(k > 1, sequence(0, k - 2), cast(array() as array<int>))"
    num = f"{r}[k] - aggregate({k_terms}, 0D, (s, j) -> s + acc.phi[j] * {r}[k - 1 - j])"
    den = f"1D - aggregate({k_terms}, 0D, (s, j) -> s + acc.phi[j] * {r}[j + 1])"
    step = (
        f"transform(array(try_divide({num}, {den})), p -> named_struct("
        f"'phi', transform(sequence(0, k - 1), j -> if(j = k - 1, p, acc.phi[j] - p * acc.phi[k - 2 - j])), "
        f"'out', concat(acc.out, array(p))))[0]"
    )
    body = (
        f"if(size({r}) > 1, aggregate(sequence(1, size({r}) - 1), "
        f"named_struct('phi', cast(array() as array<double>), 'out', array(1D)), "
        f"(acc, k) -> {step}, acc -> acc.out), array(1D))"
    )
    return F.expr(f"if({r}[0] is null, transform({r}, x -> cast(null as double)), {body})")
