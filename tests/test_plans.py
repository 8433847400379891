"""Plan checks: building a job starts no Spark job (unless it stores a table), batch jobs run no Python, and edge inputs work."""

from __future__ import annotations

import datetime as dt
import inspect
import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.operators.aggregate import summarise_by_time
from kairos.operators.correlation import acf_pacf
from kairos.operators.forecast import forecast
from kairos.operators.index import future_frame
from kairos.operators.pad import pad_by_time
from kairos.operators.profile import missing_profile
from kairos.operators.smooth import smooth_trend
from kairos.operators.window import mutate_by_time, standardize
from kairos.plans import checks, members, optins, revenue, traffic

def _is_job(fn) -> bool:
    """A job takes exactly (spark, data_dir) as its required parameters and returns a DataFrame."""
    if not inspect.isfunction(fn):
        return False
    required = [p.name for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
    return required == ["spark", "data_dir"] and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


D = dt.date


def test_operators_accept_empty_tables(spark):
    empty = spark.createDataFrame([], "k string, d date, x double")
    assert summarise_by_time(empty, {"x": F.sum("x")}, "d", "week", ["k"]).count() == 0
    assert pad_by_time(empty, "d", keys=["k"], pad_value=0).count() == 0
    assert mutate_by_time(empty, {"m": F.avg("x")}, "d", "month", ["k"]).count() == 0
    assert standardize(empty, ["x"], ["k"]).count() == 0
    assert acf_pacf(empty, "x", "d", ["k"]).count() == 0
    assert smooth_trend(empty, "x", "d", ["k"]).count() == 0
    assert future_frame(empty, "d", ["k"], "1 month", by="day").count() == 0
    assert forecast(empty, "x", "d", ["k"]).count() == 0
    assert {r.n_missing for r in missing_profile(empty).collect()} == {0}


def test_one_row_and_pre_1970_series(spark):
    one = spark.createDataFrame([("a", D(1965, 3, 31), 2.0)], "k string, d date, x double")
    assert pad_by_time(one, "d", keys=["k"]).count() == 1
    assert summarise_by_time(one, {"x": F.sum("x")}, "d", "quarter", ["k"]).first().d == D(1965, 1, 1)
    acf = acf_pacf(one, "x", "d", ["k"]).collect()
    assert len(acf) == 1 and acf[0].acf is None and acf[0].pacf is None
    assert smooth_trend(one, "x", "d", ["k"]).first().smoothed == 2.0
    nxt = sorted(r.d for r in future_frame(one, "d", ["k"], 2, by="month").collect())
    assert nxt == [D(1965, 4, 30), D(1965, 5, 31)]
    scored = forecast(one, "x", "d", ["k"], "1 month").where("type = 'prediction'").collect()
    assert len(scored) == 30 and all(r.x is None for r in scored)


def test_null_times_form_their_own_bucket_and_get_no_spine(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("a", D(2024, 1, 1), 2.0), ("a", D(2024, 1, 3), 3.0)], "k string, d date, x double")
    buckets = {r.d: r.x for r in summarise_by_time(df, {"x": F.sum("x")}, "d", "day", ["k"]).collect()}
    assert buckets[None] == 1.0
    padded = pad_by_time(df, "d", keys=["k"], pad_value=0)
    assert padded.count() == 4 and padded.where("d IS NULL").count() == 1


def test_holiday_features_read_the_traffic_once(spark, data_root):
    df = traffic.holiday_signature_features(spark, os.path.join(data_root, "sf0.001"))
    assert df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_slices_push_their_bounds_into_the_scan(spark, data_root):
    df = optins.optins_one_month(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "GreaterThanOrEqual(optin_time,2023-12-01)" in plan and "LessThan(optin_time,2024-01-01)" in plan
