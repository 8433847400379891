"""Holiday calendars, generated indexes and future frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kairos.operators.holidays import holiday_features, nyse_features, nyse_holidays
from kairos.operators.index import future_frame, infer_step, make_index

D = dt.date


def years(spark, first, last):
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))


def test_nyse_2011(spark):
    got = sorted(r.date for r in nyse_holidays(years(spark, 2011, 2011)).collect())
    want = [D(2011, 1, 17), D(2011, 2, 21), D(2011, 4, 22), D(2011, 5, 30), D(2011, 7, 4), D(2011, 9, 5), D(2011, 11, 24), D(2011, 12, 26)]
    assert got == want
    assert nyse_holidays(years(spark, 2011, 2021)).count() == 98


def test_easter_matches_known_dates(spark):
    good_fridays = {r.date for r in nyse_holidays(years(spark, 2019, 2024)).where("holiday_name = 'Good Friday'").collect()}
    assert good_fridays == {D(2019, 4, 19), D(2020, 4, 10), D(2021, 4, 2), D(2022, 4, 15), D(2023, 4, 7), D(2024, 3, 29)}


def test_juneteenth_and_observed_rules(spark):
    cal = {(r.date, r.holiday_name) for r in nyse_holidays(years(spark, 2021, 2023)).collect()}
    assert (D(2022, 6, 20), "Juneteenth") in cal and not any(n == "Juneteenth" and d.year == 2021 for d, n in cal)
    assert not any(n == "New Year's Day" and d.year == 2022 for d, n in cal)
    assert (D(2021, 12, 24), "Christmas Day") in cal and (D(2023, 1, 2), "New Year's Day") in cal


def test_nyse_features_of_own_year(spark):
    days = [dt.date(2021, 12, 31), dt.date(2022, 1, 1), dt.date(2023, 1, 2), dt.date(2024, 3, 29), dt.date(2021, 6, 18), None]
    rows = nyse_features(spark.createDataFrame([(d,) for d in days], "d date"), "d").collect()
    found = {r.d: (r.is_holiday, r.holiday_name) for r in rows}
    assert len(rows) == len(days) and found[dt.date(2024, 3, 29)] == (1, "Good Friday")
    assert found[dt.date(2023, 1, 2)][0] == 1 and all(found[days[i]] == (0, None) for i in (0, 1, 4, 5))


def test_holiday_features_never_add_rows(spark):
    facts = spark.createDataFrame([(1, dt.datetime(2023, 11, 24)), (1, dt.datetime(2023, 11, 25))], "k long, t timestamp_ntz")
    cal = spark.createDataFrame([(D(2023, 11, 24), "B"), (D(2023, 11, 24), "A"), (D(2023, 11, 24), "A")], "date date, holiday_name string")
    got = sorted(tuple(r) for r in holiday_features(facts, "t", cal).collect())
    assert got == [(1, dt.datetime(2023, 11, 24), 1, "A, B"), (1, dt.datetime(2023, 11, 25), 0, None)]


def test_make_index_variants(spark):
    keys = spark.createDataFrame([(1,), (2,)], "k long")
    days = make_index(keys, "2011", "day", 100).where("k = 1").collect()
    assert len(days) == 100 and max(r.date for r in days) == D(2011, 4, 10)
    months = make_index(keys, "2011", "month", 100, number_col="values").where("k = 1").collect()
    assert max(r.date for r in months) == D(2019, 4, 1) and max(r["values"] for r in months) == 100
    assert make_index(keys, "2011-01", "day").where("k = 2").count() == 31
    quarters = sorted(r.date for r in make_index(keys, "2011", "quarter").where("k = 2").collect())
    assert quarters == [D(2011, 1, 1), D(2011, 4, 1), D(2011, 7, 1), D(2011, 10, 1)]


def test_future_frames_infer_their_step(spark):
    keys = spark.createDataFrame([(1,)], "k long")
    days = make_index(keys, "2011-01", "day")
    feb = sorted(r.date for r in future_frame(days, "date", ["k"], "1 month").collect())
    assert feb[0] == D(2011, 2, 1) and feb[-1] == D(2011, 2, 28) and len(feb) == 28
    quarters = make_index(keys, "2011", "quarter")
    nxt = sorted(r.date for r in future_frame(quarters, "date", ["k"], 4).collect())
    assert nxt == [D(2012, 1, 1), D(2012, 4, 1), D(2012, 7, 1), D(2012, 10, 1)]
    ends = spark.createDataFrame([(1, D(2011, 1, 31)), (1, D(2011, 2, 28)), (1, D(2011, 3, 31))], "k long, date date")
    step = infer_step(ends, "date", ["k"]).first()
    assert (step["__unit"], step["__step"]) == ("month", 1)
    assert sorted(r.date for r in future_frame(ends, "date", ["k"], 2).collect()) == [D(2011, 4, 30), D(2011, 5, 31)]
