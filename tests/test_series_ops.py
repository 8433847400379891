"""Aggregation, padding, slicing, per-period values, joins and profiles on small built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kairos.operators.aggregate import strict, summarise_by_time
from kairos.operators.join import join_by_time
from kairos.operators.pad import pad_by_time
from kairos.operators.profile import missing_profile
from kairos.operators.reshape import bind_rows, filter_by_time, pivot_longer, select_by_pattern
from kairos.operators.window import mutate_by_time, standardize

D = dt.date


def weekly(spark):
    """91 Sundays from 2018-06-03; the i-th has revenue 700 * i."""
    rows = [(D(2018, 6, 3) + dt.timedelta(days=7 * i), 700.0 * (i + 1)) for i in range(91)]
    return spark.createDataFrame(rows, "purchased_at date, revenue double")


def test_monthly_rollups(spark):
    df = weekly(spark)
    floor = summarise_by_time(df, {"revenue": F.sum("revenue")}, by="month").orderBy("purchased_at").collect()
    assert len(floor) == 21 and tuple(floor[0]) == (D(2018, 6, 1), 7000.0)
    ceil = summarise_by_time(df, {"revenue": F.sum("revenue")}, by="month", mode="ceiling").orderBy("purchased_at").collect()
    assert tuple(ceil[0]) == (D(2018, 7, 1), 7000.0)
    rnd = summarise_by_time(df, {"revenue": F.sum("revenue")}, by="month", mode="round").orderBy("purchased_at").collect()
    assert len(rnd) == 22 and tuple(rnd[0]) == (D(2018, 6, 1), 2100.0)
    end = summarise_by_time(df, {"revenue": F.sum("revenue")}, by="month", mode="end").orderBy("purchased_at").collect()
    assert end[0][0] == D(2018, 6, 30) and end[-1][0] == D(2020, 2, 29)


def test_upsample_and_spread(spark):
    df = weekly(spark)
    padded = pad_by_time(df, by="day", start="2018-06")
    assert padded.count() == 633
    spread = mutate_by_time(padded, {"revenue": F.coalesce(F.sum("revenue"), F.lit(0.0)) / 7}, by="week")
    rows = {r.purchased_at: r.revenue for r in spread.collect()}
    assert rows[D(2018, 6, 1)] == 0 and rows[D(2018, 6, 9)] == 100 and rows[D(2020, 2, 23)] == 9100
    assert round(sum(rows.values()), 6) == 2875600


def test_period_mean_long(spark):
    wide = mutate_by_time(weekly(spark), {"revenue_mean": F.avg("revenue")}, by="month")
    long = pivot_longer(wide, ["revenue", "revenue_mean"])
    assert long.count() == 182
    june = long.where((F.col("name") == "revenue_mean") & (F.col("purchased_at") < "2018-07-01")).first()
    assert june.value == 1750.0
    window_plan = mutate_by_time(weekly(spark), {"m": F.median("revenue")}, by="3 months", method="window")
    join_plan = mutate_by_time(weekly(spark), {"m": F.median("revenue")}, by="3 months")
    assert sorted(window_plan.collect()) == sorted(join_plan.collect())


def test_pad_keeps_existing_nulls_and_off_grid_rows(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), None), (D(2024, 1, 3), 5)], "d date, v bigint")
    out = sorted(tuple(r) for r in pad_by_time(df, "d", pad_value=0).collect())
    assert out == [(D(2024, 1, 1), None), (D(2024, 1, 2), 0), (D(2024, 1, 3), 5)]
    early = spark.createDataFrame([(D(2021, 5, 1), 1), (D(2022, 1, 3), 2)], "d date, v bigint")
    got = pad_by_time(early, "d", pad_value=0, start="2022-01")
    assert got.count() == 4 and got.where("d = '2021-05-01'").first().v == 1


def test_pad_is_idempotent_and_per_key_with_null_keys(spark):
    rows = [("a", D(2024, 1, 1), 1), ("a", D(2024, 1, 4), 2), (None, D(2024, 1, 2), 3), (None, D(2024, 1, 3), 4), ("b", D(2024, 1, 1), 5)]
    df = spark.createDataFrame(rows, "k string, d date, v bigint")
    once = pad_by_time(df, "d", keys=["k"], pad_value=0)
    twice = pad_by_time(once, "d", keys=["k"], pad_value=0)
    assert once.count() == 4 + 2 + 1
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    grouped = sorted(once.collect(), key=str)
    single = sorted(
        bind_rows(*[pad_by_time(df.where(F.col("k").eqNullSafe(F.lit(k))), "d", keys=["k"], pad_value=0) for k in ("a", "b", None)]).collect(),
        key=str,
    )
    assert grouped == single


def test_pad_hours_and_months(spark):
    hours = spark.createDataFrame([(dt.datetime(2024, 3, 10, 0), 1), (dt.datetime(2024, 3, 10, 5), 2)], "t timestamp_ntz, v bigint")
    assert pad_by_time(hours, "t", by="hour").count() == 6
    months = spark.createDataFrame([(D(2011, 1, 31), 1), (D(2011, 12, 31), 2)], "t date, v bigint")
    got = sorted(r.t for r in pad_by_time(months, "t", by="month").collect())
    assert got[1] == D(2011, 2, 28) and got[2] == D(2011, 3, 31) and len(got) == 12


def test_filter_by_partial_dates(spark):
    days = spark.createDataFrame([(D(2019, 11, 1) + dt.timedelta(days=i),) for i in range(120)], "d date")
    assert filter_by_time(days, "2019-12", "2019-12").count() == 31
    assert filter_by_time(days, "2019-12", "2020-01-12").count() == 43
    ts = spark.createDataFrame([(dt.datetime(2019, 12, 31, 23, 59, 59, 999999),)], "t timestamp_ntz")
    assert filter_by_time(ts, None, "2019-12").count() == 1


def test_filter_reaches_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "days")
    spark.createDataFrame([(D(2020, 1, 1),)], "d date").write.parquet(path)
    plan = filter_by_time(spark.read.parquet(path), "2019-12")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(d" in plan


def test_strict_sum_and_plain_sum(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), 1), (D(2024, 1, 1), None)], "d date, v bigint")
    row = summarise_by_time(df, {"s": F.sum("v"), "strict": strict(F.sum("v"), F.col("v"))}).first()
    assert row.s == 1 and row.strict is None


def test_join_date_to_timestamp(spark):
    left = spark.createDataFrame([(1, D(2024, 1, 1)), (1, D(2024, 1, 2))], "k long, d date")
    right = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 7)], "k long, t timestamp_ntz, v long")
    out = sorted(tuple(r) for r in join_by_time(left, right, "d", "t", ["k"]).collect())
    assert out == [(1, D(2024, 1, 1), 7), (1, D(2024, 1, 2), None)]


def test_missing_profile_counts_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "")], "x double, s string")
    got = {r.feature: (r.n_missing, round(r.pct_missing, 6)) for r in missing_profile(df).collect()}
    assert got == {"x": (2, 0.666667), "s": (1, 0.333333)}
    empty = missing_profile(df.limit(0)).collect()
    assert all(r.pct_missing == 0.0 for r in empty)


def test_standardize(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 6)], "x double")
    got = sorted(round(r.x, 6) for r in standardize(df, ["x"]).collect())
    assert got == [-1.264911, -0.632456, 0.0, 0.632456, 1.264911]
    one = spark.createDataFrame([(1, 3.0)], "k long, x double")
    assert standardize(one, ["x"], ["k"]).first().x is None


def test_select_by_pattern(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a long, pageViews long, organicSearches long, sessions long")
    assert select_by_pattern(df, "pageViews", "sessions").columns == ["pageViews", "organicSearches", "sessions"]
    assert select_by_pattern(df, contains="s").columns == ["pageViews", "organicSearches", "sessions"]


def test_small_column_helpers(spark):
    from kairos.functions.periods import subtract_period
    from kairos.functions.scalars import nan_to_null, weekday_label, weekday_number
    from kairos.operators.index import time_index
    from kairos.operators.reshape import add_constant, column_range, mutate_across

    df = spark.createDataFrame([(1, D(2024, 3, 10), 4.0, float("nan"))], "k long, d date, a double, b double")
    assert column_range(df, "d", "a") == ["d", "a"]
    assert add_constant(df, "type", "actual").first().type == "actual"
    row = mutate_across(df, ["a", "b"], nan_to_null).first()
    assert row.a == 4.0 and row.b is None
    assert time_index(df, keys=["k"]).columns == ["k", "d"]
    out = df.select(
        weekday_label(F.col("d")).alias("w"), weekday_number(F.col("d")).alias("n"), subtract_period(F.col("d"), "day", df.schema["d"].dataType).alias("p")
    ).first()
    assert (out.w, out.n, out.p) == ("Sun", 1, D(2024, 3, 9))
