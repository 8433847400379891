"""How well the trend-plus-weekday forecast would have done from every past month on.

A model's training rows are all days before its month, so models of neighbouring months differ by
one month of sums.  Sums per month and weekday are therefore taken once and added up along
each series, which fits the models of all months in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kairos.operators._common import key_list, time_column

WEEKDAYS = range(1, 8)


def backtest_forecast(
    df: DataFrame, value_col: str, time_col: str | None = None, keys: "str | Iterable[str] | None" = (), months: int = 2
) -> DataFrame:
    """``(keys, origin, n_train, n_test, mae, rmse, naive_mae)``, a row per month with days before it and days to test.

    ``df`` is a daily series.  The model of a month (see :mod:`kairos.operators.forecast`) is fitted on all days before
    its first day, ``origin``, and tested on the days of this and the next ``months - 1`` months.  The errors are taken over test
    days with a prediction and are NULL without any; ``naive_mae`` is that of repeating the latest value of the same weekday.
    Days without a value don't count.
    """
    ks, day = key_list(keys), F.col(time_column(df, time_col)).cast("date")
    days = df.select(*ks, day.alias("day"), F.col(value_col).cast("double").alias("y")).where("day IS NOT NULL AND y IS NOT NULL")
    days = days.withColumns({"month": F.trunc("day", "month"), "weekday": F.dayofweek("day"), "at": F.dayofmonth("day") - 1.0})
    sums = [F.collect_list(F.struct("day", "weekday", "y")).alias("days")]
    for w in WEEKDAYS:
        on = F.col("weekday") == w
        values = {"n": F.lit(1.0), "t": F.col("at"), "tt": F.col("at") * F.col("at"), "y": F.col("y"), "ty": F.col("at") * F.col("y")}
        sums += [F.sum(F.when(on, v)).alias(f"{name}{w}") for name, v in values.items()]
        sums.append(F.max(F.when(on, F.struct("day", "y"))).alias(f"last{w}"))
    monthly = days.groupBy(*ks, "month").agg(*sums)

    # time counts from the series' first month: large numbers would spoil the sums of squares
    series = Window.partitionBy(*ks)
    monthly = monthly.withColumn("first", F.min("month").over(series)).withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    shift, own = F.datediff("month", "first"), F.col("ahead") == 0
    origin = F.add_months("month", -F.col("ahead"))
    earlier = series.orderBy(F.year(origin) * 12 + F.month(origin)).rangeBetween(Window.unboundedPreceding, -1)
    before = {}
    for w in WEEKDAYS:
        n, t, tt, y, ty = (F.col(f"{name}{w}") for name in ("n", "t", "tt", "y", "ty"))
        shifted = {"n": n, "t": t + n * shift, "tt": tt + 2 * shift * t + n * shift * shift, "y": y, "ty": ty + shift * y}
        before |= {f"{name}{w}": F.sum(F.when(own, v)).over(earlier) for name, v in shifted.items()}
        before[f"last{w}"] = F.max(F.when(own, F.col(f"last{w}"))).over(earlier)
    models = monthly.select(*ks, origin.alias("origin"), "first", "days", *[v.alias(name) for name, v in before.items()])

    def pooled(a: str, b: str, ab: str):
        parts = [F.col(f"{ab}{w}") - F.col(f"{a}{w}") * F.col(f"{b}{w}") / F.col(f"n{w}") for w in WEEKDAYS]
        return sum((F.coalesce(x, F.lit(0.0)) for x in parts[1:]), F.coalesce(parts[0], F.lit(0.0)))

    count = sum((F.coalesce(f"n{w}", F.lit(0.0)) for w in WEEKDAYS), F.lit(0.0)).cast("long")
    sxx, sxy = pooled("t", "t", "tt"), pooled("t", "y", "ty")
    of_day = F.array(
        *[
            F.struct(
                (F.col(f"t{w}") / F.col(f"n{w}")).alias("t"),
                (F.col(f"y{w}") / F.col(f"n{w}")).alias("y"),
                F.col(f"last{w}.y").alias("last"),
            )
            for w in WEEKDAYS
        ]
    )
    models = models.select(*ks, "origin", "first", "days", count.alias("n_train"), sxx.alias("sxx"), sxy.alias("sxy"), of_day.alias("model"))
    models = models.where("n_train > 0").withColumn("slope", F.when(F.col("sxx") != 0, F.col("sxy") / F.col("sxx")))
    tests = models.withColumn("test", F.explode("days")).withColumn("m", F.get("model", F.col("test.weekday") - 1))
    predicted = F.col("m.y") + F.col("slope") * (F.datediff("test.day", "first") - F.col("m.t"))
    tests = tests.select(
        *ks, "origin", "n_train", (F.col("test.y") - predicted).alias("error"), (F.col("test.y") - F.col("m.last")).alias("naive")
    )
    return tests.groupBy(*ks, "origin", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg(F.when(F.col("error").isNotNull(), F.abs("naive"))).alias("naive_mae"),
    )
