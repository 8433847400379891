"""Series that are constant, very short or versioned, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from kairos.operators.correlation import acf_pacf, lagged_products
from kairos.operators.holidays import holiday_features
from kairos.operators.index import future_frame
from kairos.operators.window import standardize
from kairos.plans.optins import optins_country_monthly, optins_rating_weekly_padded
from kairos.sources.schemas import SCHEMAS

DAY = dt.date(2023, 1, 1)


@pytest.mark.parametrize("value", [math.log(4), 0.1, 1e9 / 3])
def test_constant_series_have_no_correlations_or_scores(spark, value):
    rows = [(n, DAY + dt.timedelta(i), value, float(i % 5)) for n in (2, 3, 7, 50) for i in range(n)]
    df = spark.createDataFrame(rows, "k int, d date, x double, y double").repartition(6)
    found = acf_pacf(df, "x", "d", ["k"], predictors=["y"]).collect()
    assert found and all(r.acf is None and r.pacf is None and r.ccf_y is None for r in found)
    assert all(r.ccf_x is None for r in lagged_products(df, "y", ["x"], "d", ["k"]).collect())
    assert all(r.x is None for r in standardize(df, ["x"], ["k"]).collect())


def test_future_of_one_row_and_of_every_second_day(spark):
    rows = [(1, DAY)] + [(2, DAY + dt.timedelta(i)) for i in (0, 2, 4)]
    df = spark.createDataFrame(rows, "k int, d date")
    ends = {1: DAY, 2: DAY + dt.timedelta(4)}
    count = lambda out: {k: sorted(r.d for r in out.collect() if r.k == k) for k in ends}
    daily = count(future_frame(df, "d", ["k"], "2 months", by="day"))
    assert daily[1] == [DAY + dt.timedelta(i) for i in range(1, 60)] and len(daily[2]) == 59
    inferred = count(future_frame(df, "d", ["k"], "2 months"))
    assert inferred[1] == daily[1] and inferred[2] == [ends[2] + dt.timedelta(2 * i) for i in range(1, 30)]


@pytest.fixture
def members_dir(spark, tmp_path):
    """Made-up members: 1 opts in on two days and changes rating and country, 2 has no latest rating."""

    def row(member, rating, optin, changed, cc):
        given = {"member_id": member, "list_id": 1, "email": "a@example.com", "member_rating": rating, "optin_time": optin}
        given |= {"last_changed": changed, "status": "subscribed", "cc": cc}
        return tuple(given.get(f.name) for f in SCHEMAS["optin_members"])

    rows = [
        row(1, 2, DAY, DAY, "us"),
        row(1, 5, DAY + dt.timedelta(8), DAY + dt.timedelta(9), "DE "),
        row(2, 3, DAY, DAY, None),
        row(2, None, DAY, DAY + dt.timedelta(1), "fr"),
    ]
    spark.createDataFrame(rows, SCHEMAS["optin_members"]).write.parquet(str(tmp_path / "optin_members.parquet"))
    return str(tmp_path)


def test_older_optins_count_under_the_current_rating_and_country(spark, members_dir):
    weekly = {(r.member_rating, r.optin_time): r.optins for r in optins_rating_weekly_padded(spark, members_dir).collect()}
    assert weekly == {(5, DAY): 1, (5, DAY + dt.timedelta(7)): 1, (None, DAY): 1}
    monthly = {(r.cc, r.month): r.optins for r in optins_country_monthly(spark, members_dir).collect()}
    assert monthly == {("DE", DAY): 2, ("FR", DAY): 1}


def test_one_flag_per_holiday(spark):
    days = spark.createDataFrame([(DAY,), (DAY + dt.timedelta(1),)], "d date")
    calendar = spark.createDataFrame([(DAY, "New Year"), (DAY, "Founders")], "date date, holiday_name string")
    rows = holiday_features(days, "d", calendar, flags=["New Year", "Labor"]).orderBy("d").collect()
    assert [(r.is_holiday, r.holiday_name, r["New Year"], r.Labor) for r in rows] == [(1, "Founders, New Year", 1, 0), (0, None, 0, 0)]
