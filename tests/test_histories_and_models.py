"""Hand-worked cases of histories, loads, cohorts, clocks and models; all rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from kairos.functions.arrays import median_of
from kairos.operators.backtest import backtest_forecast
from kairos.operators.history import state_history
from kairos.operators.holidays import FLAG_COLUMNS, nyse_flags
from kairos.operators.regression import least_squares
from kairos.operators.window import apply_by_time, cap_by_time
from kairos.plans import members, traffic
from kairos.sources.schemas import SCHEMAS

D, T = dt.date, dt.datetime


def test_caps_follow_the_callers_function(spark):
    rows = [("a", D(2024, 1, d), float(x), 1) for d, x in enumerate([1, 2, 3, 4, 100], 1)]
    rows += [("a", D(2024, 2, 1), 50.0, None), ("a", D(2024, 2, 2), None, 9), ("b", D(2024, 1, 1), 70.0, 5)]
    df = spark.createDataFrame(rows, "k string, d date, x double, y int")
    twice_median = cap_by_time(df, lambda v: 2 * median_of(v), ["x", "y"], "d", "month", ["k"])
    got = {(r.k, r.d): (r.x, r.y, r.n_capped) for r in twice_median.collect()}
    assert twice_median.columns == ["k", "d", "x", "y", "n_capped"] and len(got) == len(rows)
    assert got["a", D(2024, 1, 5)] == (6.0, 1, 1) and got["a", D(2024, 1, 4)] == (4.0, 1, 0)
    assert got["a", D(2024, 2, 1)] == (50.0, None, 0) and got["a", D(2024, 2, 2)] == (None, 9, 0)
    second = apply_by_time(df, lambda v: F.get(v, 1), ["x"], "d", "month", ["k"], "_second").collect()
    assert {(r.k, r.d.month): r.x_second for r in second} == {("a", 1): 2.0, ("a", 2): None, ("b", 1): None}


def test_a_function_that_runs_in_python_is_called_once_per_period(spark):
    @F.pandas_udf("double")
    def widest_gap(values):
        return values.map(lambda v: float(np.diff(v).max()) if len(v) > 1 else None)

    df = spark.createDataFrame([(D(2024, 1, d), x) for d, x in ((1, 5.0), (2, 1.0), (3, 11.0))], "d date, x double")
    assert {r.x_period for r in apply_by_time(df, widest_gap, ["x"]).collect()} == {6.0}


def test_a_state_that_returns_is_a_new_row(spark):
    days = [(1, D(2024, 1, d), s, r) for d, s, r in ((1, "on", 3), (5, "on", 3), (9, "off", 3), (12, "on", 3), (20, "on", None), (21, "on", None))]
    versions = spark.createDataFrame(days + [(2, D(2024, 1, 1), None, None)], "id long, day date, status string, rating int")
    found = sorted(map(tuple, state_history(versions, ["id"], "day", ["status", "rating"]).collect()), key=str)
    assert found == [
        (1, "off", 3, D(2024, 1, 9), D(2024, 1, 11)),
        (1, "on", 3, D(2024, 1, 1), D(2024, 1, 8)),
        (1, "on", 3, D(2024, 1, 12), D(2024, 1, 19)),
        (1, "on", None, D(2024, 1, 20), None),
        (2, None, None, D(2024, 1, 1), None),
    ]


def test_stored_history_takes_exports_in_any_order(spark, data_root, tmp_path):
    raw = members.members(spark, f"{data_root}/odd")
    late, early = raw.where("last_changed >= '2023-01-01'"), raw.where("last_changed < '2023-01-01'")
    whole = members.upsert_history(str(tmp_path / "whole"), raw).collect()
    members.upsert_history(str(tmp_path / "parts"), late)
    members.upsert_history(str(tmp_path / "parts"), early)
    again = members.upsert_history(str(tmp_path / "parts"), late).collect()
    assert sorted(again, key=str) == sorted(whole, key=str)


def hours(spark, rows):
    """A raw hourly export of site 1 from (hour text, page views, day of extraction)."""
    full = [(1, hour, views, None, None, extracted) for hour, views, extracted in rows]
    return spark.createDataFrame(full, SCHEMAS["web_hours"])


def test_ledger_survives_a_stop_between_two_loads(spark, tmp_path):
    raw = hours(spark, [
        ("2024010100", 5, T(2024, 1, 5)), ("2024010100", 6, T(2024, 1, 9)), ("2024010101", 1, T(2024, 1, 9)), ("junk", 1, T(2024, 1, 9)),
        ("2024010100", 6, T(2024, 2, 1)), ("2024010101", None, T(2024, 2, 1)), ("2024020100", 8, T(2024, 2, 2)),
        ("2024010101", None, T(2024, 4, 1)),
    ])
    want = [
        (D(2024, 1, 1), 4, 1, 1, 2, 0, 0),
        (D(2024, 2, 1), 3, 0, 0, 1, 1, 1),
        (D(2024, 4, 1), 1, 0, 0, 0, 0, 1),
    ]
    folder = str(tmp_path / "loads")
    first = traffic.load_extracts(folder, raw.where("extracted_at < '2024-02-01'"))
    assert [tuple(r) for r in first.collect()] == want[:1]
    (tmp_path / "loads" / "hours" / "v2-202402").mkdir()  # the second load began and stopped
    for _ in range(2):  # the second time there is nothing left to merge
        assert [tuple(r) for r in traffic.load_extracts(folder, raw).orderBy("load_month").collect()] == want
    kept = traffic.kept_hours(raw)
    table = traffic.hourly_table(f"{folder}/hours").rows(spark, kept.schema)
    assert sorted(table.collect(), key=str) == sorted(kept.collect(), key=str) and table.count() == 3


def test_clock_changes_keep_the_offset_from_before(spark):
    """New York skips 02:00 on 10 March 2024 and repeats 01:00 on 3 November; Kolkata is half an hour off."""
    local = [(1, T(2024, 3, 10, 1)), (1, T(2024, 3, 10, 2)), (1, T(2024, 3, 10, 3)), (1, T(2024, 11, 3, 1)), (1, T(2024, 11, 3, 2))]
    local += [(2, T(2024, 3, 10, 12)), (9, T(2024, 3, 10, 12))]
    kept = spark.createDataFrame([(*r, 10, None, 1) for r in local], "property_id long, hour timestamp_ntz, pageViews long, organicSearches long, sessions long")
    sites = spark.createDataFrame([(1, "America/New_York"), (2, "Asia/Kolkata")], "property_id long, time_zone string")
    found = {r.hour: (r.sites, r.pageViews, r.organicSearches) for r in traffic.network_traffic(kept, sites).collect()}
    assert found == {
        T(2024, 3, 10, 6): (2, 20, None),
        T(2024, 3, 10, 7): (1, 20, None),
        T(2024, 11, 3, 5): (1, 10, None),
        T(2024, 11, 3, 7): (1, 10, None),
    }


def test_cohorts_shrink_as_members_leave(spark):
    rows = [(1, "subscribed", D(2024, 1, 9), None), (1, "unsubscribed", D(2024, 1, 2), D(2024, 1, 30)), (1, "unsubscribed", D(2024, 1, 2), D(2024, 3, 1))]
    rows += [(1, "unsubscribed", D(2024, 1, 3), None), (1, "cleaned", D(2024, 1, 3), None), (2, "subscribed", D(2024, 4, 1), None)]
    rows += [(2, "unsubscribed", D(2024, 3, 5), D(2024, 2, 1))]  # left before joining
    current = spark.createDataFrame(rows, "list_id long, status string, optin_time date, unsub_time date")
    found = members.retention(current, F.lit(D(2024, 3, 1))).collect()
    assert {(r.list_id, r.cohort.month, r.months): (r.members, r.retained) for r in found} == {
        (1, 1, 0): (3, 2), (1, 1, 1): (3, 2), (1, 1, 2): (3, 1), (2, 3, 0): (1, 0),
    }
    assert all(r.retention == r.retained / r.members for r in found)


def test_regression_matches_a_direct_solution(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((60, 3)) * [1, 1e-3, 1e4] + [5, 0, 1e5]
    y = x @ [2, 300, 1e-4] + rng.standard_normal(60)
    rows = [("fit", *map(float, r), float(v)) for r, v in zip(x, y, strict=True)] + [("fit", None, 1.0, 1.0, 1.0)]
    rows += [("same", float(a), float(a), float(b), float(c)) for a, b, c in rng.standard_normal((9, 3))]
    rows += [("sum", float(a), float(b), float(a - 2 * b + 1), float(c)) for a, b, c in rng.standard_normal((9, 3))]
    rows += [("short", float(a), float(b), float(c), float(a)) for a, b, c in rng.standard_normal((4, 3))]
    rows += [("flat", float(a), float(b), float(c), 7.1) for a, b, c in rng.standard_normal((9, 3))]
    df = spark.createDataFrame(rows, "k string, a double, b double, c double, y double").repartition(5)
    found = {r.k: r for r in least_squares(df, "y", ["a", "b", "c"], ["k"]).collect()}
    design = np.column_stack([np.ones(60), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    fit = found.pop("fit")
    assert fit.n == 60 and [fit.intercept, fit.b_a, fit.b_b, fit.b_c] == pytest.approx(want.tolist(), rel=1e-6)
    assert fit.r_squared == pytest.approx(1 - ((y - design @ want) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert {k: r.n for k, r in found.items()} == {"same": 9, "sum": 9, "short": 4, "flat": 9}
    assert all(v is None for r in found.values() for v in r[2:])


def test_backtest_of_a_perfect_trend_and_of_too_little_data(spark):
    start = D(2024, 1, 1)
    line = [("line", start + dt.timedelta(d), 10.0 + 2 * d + 5 * (d % 7)) for d in range(100)]
    rows = line + [("new", D(2024, 5, 3), 1.0), ("gap", D(2024, 1, 31), 4.0), ("gap", D(2024, 4, 3), 6.0), ("gap", D(2024, 4, 4), None)]
    found = {(r.k, r.origin): r for r in backtest_forecast(spark.createDataFrame(rows, "k string, d date, y double"), "y", "d", ["k"]).collect()}
    assert set(found) == {("line", D(2024, m, 1)) for m in (2, 3, 4)} | {("gap", D(2024, m, 1)) for m in (3, 4)}
    february = found["line", D(2024, 2, 1)]
    assert (february.n_train, february.n_test) == (31, 60) and february.mae < 1e-9 and february.rmse < 1e-9
    assert february.naive_mae == pytest.approx(np.mean([2 * 7 * (1 + d // 7) for d in range(60)]))
    assert found["gap", D(2024, 3, 1)][2:] == (1, 1, None, None, None)


def test_holiday_columns_of_two_years(spark):
    days = spark.range(731).select(F.date_add(F.lit(D(2023, 1, 1)), F.col("id").cast("int")).alias("d"))
    rows = nyse_flags(days, "d").collect()
    observed = {(c, r.d) for r in rows for c in FLAG_COLUMNS.values() if r[c]}
    assert len(observed) == 20 and max(sum(r[1:]) for r in rows) == 1
    assert {("new_years_day", D(2023, 1, 2)), ("good_friday", D(2024, 3, 29)), ("juneteenth", D(2023, 6, 19))} <= observed


def test_model_table_joins_history_and_future(spark, data_root):
    rows = traffic.traffic_model_features(spark, f"{data_root}/odd").orderBy("property_id", "dateHour").collect()
    for _, site in itertools.groupby(rows, lambda r: r.property_id):
        site = list(site)
        past = [r for r in site if r.type == "actual"]
        future = site[len(past):]
        assert all(r.type == "future" and r.pageViews is None for r in future) and len(future) in range(59, 63)
        assert all(b.dateHour - a.dateHour == dt.timedelta(1) for a, b in itertools.pairwise([past[-1], *future]))
        assert all(r.t == (r.dateHour - T(1970, 1, 1)).total_seconds() and r.weekday == r.dateHour.isoweekday() % 7 + 1 for r in site)
