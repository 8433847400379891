"""Local quadratic trend smoother (LOESS without robustness passes).

For row ``i`` of a time-ordered series of ``n`` rows, the smoother takes the
``q = min(span, n)`` consecutive rows containing it, centred as far as the ends
allow.  With ``h`` the largest time distance from row ``i`` in that window,
each neighbour has weight ``(1 - |d/h|^3)^3`` for its distance ``d``, and the
smoothed value is the intercept at ``d = 0`` of the weighted least-squares
quadratic in ``d`` (Cramer's rule on the 3 x 3 normal equations).  With fewer
than three positive weights the row keeps its own value.  An exactly quadratic
series is returned unchanged.

Plan, all inside whole-stage code generation after one exchange by series:
window functions at fixed offsets give each row its window ends and ``h``; a
bounded sliding frame (at most ``2 * span - 1`` rows) gathers its neighbours;
the neighbours are exploded and their weighted moments summed by an ordinary
grouped aggregate on (series, row), which needs no further exchange because the
rows are already partitioned by series.  Only ``n`` rows per series are
shuffled, and memory per row is bounded by the span, not by the series.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kairos.functions.periods import epoch_seconds
from kairos.operators._common import dtype_of, key_list, time_column

SPAN = 91


def smooth_trend(
    df: DataFrame,
    value_col: str,
    time_col: str | None = None,
    keys: "str | Iterable[str] | None" = (),
    span: int = SPAN,
    out_col: str = "smoothed",
) -> DataFrame:
    """Add ``out_col``: the local quadratic trend of ``value_col`` within each series."""
    t = time_column(df, time_col)
    ks = key_list(keys)
    one = not ks
    src = df.withColumn("__all", F.lit(1)) if one else df
    part = ["__all"] if one else ks
    half = (span - 1) // 2
    ordered = Window.partitionBy(*part).orderBy(t)
    whole = Window.partitionBy(*part)
    secs = epoch_seconds(F.col(t), dtype_of(df, t)).cast("double")
    rows = src.withColumn("__s", secs).withColumn("__pos", F.row_number().over(ordered) - 1)
    rows = rows.withColumn("__n", F.count(F.lit(1)).over(whole))

    pos, n, s = F.col("__pos"), F.col("__n"), F.col("__s")

    def time_at(k):
        return F.max(F.when(pos == k, s)).over(whole)

    # window ends: fixed offsets inside a long series, the series ends near them
    short = n <= span
    before = pos - half
    start = F.when(short, F.lit(0)).otherwise(F.least(F.greatest(before, F.lit(0)), n - span))
    first_s, last_s = F.min(s).over(whole), F.max(s).over(whole)
    t_start = (
        F.when(short | (before < 0), first_s).when(before > n - span, time_at(n - span)).otherwise(F.lag(s, half).over(ordered))
    )
    t_end = (
        F.when(short, last_s)
        .when(before < 0, time_at(F.lit(span - 1)))
        .when(before > n - span, last_s)
        .otherwise(F.lead(s, span - 1 - half).over(ordered))
    )
    rows = rows.withColumn("__start", start).withColumn("__h", F.greatest(s - t_start, t_end - s))
    frame = ordered.rowsBetween(-(span - 1), span - 1)
    neighbours = F.collect_list(F.struct(s.alias("s"), F.col(value_col).cast("double").alias("y"))).over(frame)
    rows = rows.withColumn("__nb", neighbours)

    rest = [c for c in df.columns if c not in part]
    q = F.least(F.lit(span), n)
    # the frame starts at max(pos - span + 1, 0); keep exactly the q rows of the window
    frame_first = F.greatest(pos - (span - 1), F.lit(0))
    window_rows = F.slice("__nb", (F.col("__start") - frame_first + 1).cast("int"), q.cast("int"))
    pairs = rows.select(*part, "__pos", "__s", "__h", *rest, F.explode(window_rows).alias("__e"))
    u = F.try_divide(F.col("__e.s") - F.col("__s"), F.col("__h"))
    cube = F.abs(u) * F.abs(u) * F.abs(u)
    pairs = pairs.withColumn("__u", u).withColumn("__w", (F.lit(1.0) - cube) * (F.lit(1.0) - cube) * (F.lit(1.0) - cube))
    uu, ww, y = F.col("__u"), F.col("__w"), F.col("__e.y")
    moments = pairs.groupBy(*part, "__pos").agg(
        *[F.first(c).alias(c) for c in rest],
        F.first("__h").alias("__h"),
        F.sum(ww).alias("s0"),
        F.sum(ww * uu).alias("s1"),
        F.sum(ww * uu * uu).alias("s2"),
        F.sum(ww * uu * uu * uu).alias("s3"),
        F.sum(ww * uu * uu * uu * uu).alias("s4"),
        F.sum(ww * y).alias("t0"),
        F.sum(ww * uu * y).alias("t1"),
        F.sum(ww * uu * uu * y).alias("t2"),
        F.count_if(ww > 0).alias("np"),
    )
    s0, s1, s2, s3, s4, t0, t1, t2 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4", "t0", "t1", "t2"))
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    num = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    fit = F.when((F.col("__h") > 0) & (F.col("np") >= 3), F.try_divide(num, det))
    value = F.coalesce(fit, F.col(value_col).cast("double"))
    return moments.select(*df.columns, value.alias(out_col))
