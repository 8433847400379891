"""Hand-worked cases of audiences, estimates, effects, promotions and table checks; all rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kairos.operators.rules import failing_rows, rule_counts
from kairos.operators.seasonal import seasonal_estimates
from kairos.plans import checks, members, traffic

D, T = dt.date, dt.datetime
HOURS = "property_id long, hour timestamp_ntz, pageViews long, organicSearches long, sessions long"
DAYS = "property_id long, dateHour timestamp_ntz, pageViews long, organicSearches long, sessions long"


def test_one_refusal_keeps_an_address_off_that_list_only(spark):
    day = D(2024, 1, 1)
    rows = [
        (1, "a@x", "subscribed", day, day), (1, "a@x", "unsubscribed", day, day), (2, "a@x", "subscribed", day, None),
        (1, "b@x", "subscribed", None, day), (2, "b@x", "pending", None, day),
        (1, "c@x", "subscribed", day, day), (2, "c@x", "subscribed", None, day), (3, "c@x", "subscribed", None, day), (9, "c@x", "subscribed", day, day),
    ]
    current = spark.createDataFrame(rows, "list_id long, email string, status string, confirm_time date, optin_time date")
    lists = spark.createDataFrame([(1, "one", True), (2, "one", False), (3, "two", False)], "list_id long, brand string, double_optin boolean")
    found = {tuple(r) for r in members.mailable_addresses(current, lists).collect()}
    assert found == {("one", "a@x", 2, 1), ("one", "c@x", 1, 2), ("two", "c@x", 3, 1)}


def test_estimates_rest_on_measured_weeks_only(spark):
    weeks = [4.0, None, 10.0, None, None, None, None, None, None, 7.0]
    rows = [("a", T(2024, 1, 1) + dt.timedelta(7 * i), v) for i, v in enumerate(weeks)] + [("a", T(2024, 1, 9), 99.0), ("b", T(2024, 1, 8), None)]
    found = seasonal_estimates(spark.createDataFrame(rows, "k string, t timestamp_ntz, x double"), ["x"], "t", ["k"])
    got = {(r.k, r.t): r.x_estimate for r in found.collect()}
    assert [got["a", T(2024, 1, 1) + dt.timedelta(7 * i)] for i in range(10)] == [None, 7.0, None, 7.0, 7.0, 8.5, 8.5, 7.0, 7.0, None]
    assert got["b", T(2024, 1, 8)] is None and got["a", T(2024, 1, 9)] is None


def test_an_outage_is_filled_and_a_whole_day_keeps_its_sums(spark):
    hours = [T(2024, 1, 1) + dt.timedelta(hours=h) for h in range(24 * 15)]
    lost = {T(2024, 1, 8, h) for h in range(6)}
    kept = spark.createDataFrame([(1, h, 10 + h.hour, None, None if h.hour == 9 else 2) for h in hours if h not in lost], HOURS)
    found = {r.dateHour.day: r for r in traffic.filled_days(kept).collect()}
    assert len(found) == 15 and {r.pageViews for r in found.values()} == {sum(range(10, 34))}
    assert {d: (r.hours_missing, r.pageViews_estimated) for d, r in found.items() if r.hours_missing} == {8: (6, 75.0)}
    assert {r.organicSearches for r in found.values()} == {None} and {r.sessions for r in found.values()} == {46.0}


def test_a_holiday_has_one_effect_on_all_sites(spark):
    """Every site loses half of its page views on 4 July 2023 but one, which loses none; 100 and 300 are expected."""
    rows = []
    for site, usual, on_holiday in ((1, 100, 50), (2, 300, 300)):
        days = [T(2023, 6, 20) + dt.timedelta(d) for d in range(40)]
        rows += [(site, d, on_holiday if d == T(2023, 7, 4) else usual, None, None) for d in days]
    rows.append((3, T(2023, 7, 4), 5, None, None))  # nothing to expect from
    found = traffic.holiday_adjusted(spark.createDataFrame(rows, DAYS)).collect()
    tagged = {r.property_id: r for r in found if r.holiday_name}
    assert len(found) == 81 and {r.holiday_name for r in tagged.values()} == {"Independence Day"}
    assert all(abs(r.effect - 350 / 400) < 1e-9 for r in tagged.values())
    assert abs(tagged[1].adjusted + tagged[2].adjusted - 400) < 1e-6
    assert all(r.effect == 1 and r.adjusted == r.pageViews for r in found if not r.holiday_name)


def test_rules_count_what_they_apply_to(spark):
    df = spark.createDataFrame([(1,), (-1,), (-9,), (None,)], "x int")
    rules = {"positive": F.col("x") > 0, "small": F.abs("x") < 5}
    assert {tuple(r) for r in rule_counts(df, rules).collect()} == {("positive", 3, 2), ("small", 3, 1)}
    assert {tuple(r) for r in failing_rows(df, rules).collect()} == {(-1, "positive"), (-9, "positive"), (-9, "small")}
    assert {tuple(r) for r in rule_counts(df.limit(0), rules).collect()} == {("positive", 0, 0), ("small", 0, 0)}


def test_rows_set_aside_are_those_counted(spark, data_root, tmp_path):
    report = checks.check_sources(spark, f"{data_root}/odd", str(tmp_path)).collect()
    assert len(report) == 9 and sum(r.failed for r in report) > 0
    for source in {r.source for r in report}:
        written = {part.name[5:]: spark.read.parquet(str(part)).count() for part in (tmp_path / source).glob("*/rule=*")}
        assert written == {r.rule: r.failed for r in report if r.source == source and r.failed}
