"""Bucket labels, calendar offsets and hour parsing on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.functions.periods import add_period, bucket, epoch_seconds, partial_bounds, period
from kairos.functions.scalars import parse_hour


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("t", dtype)]))


def labels(spark, values, by, mode="floor", dtype=T.DateType()):
    df = one_col(spark, values, dtype)
    return [r[0] for r in df.select(bucket(F.col("t"), by, dtype, mode)).collect()]


D = dt.date


def test_week_floor_starts_on_sunday(spark):
    assert labels(spark, [D(2018, 6, 2), D(2018, 6, 3)], "1 week") == [D(2018, 5, 27), D(2018, 6, 3)]


def test_three_month_floor_is_calendar_quarter(spark):
    assert labels(spark, [D(2018, 6, 3), D(1969, 12, 31)], "3 months") == [D(2018, 4, 1), D(1969, 10, 1)]


def test_month_ceiling_on_boundary_moves_on(spark):
    assert labels(spark, [D(2018, 7, 1)], "month", "ceiling") == [D(2018, 8, 1)]


def test_month_round_ties_go_up(spark):
    assert labels(spark, [D(2018, 9, 15), D(2018, 9, 16)], "month", "round") == [D(2018, 9, 1), D(2018, 10, 1)]


def test_month_end_label(spark):
    assert labels(spark, [D(2024, 2, 10), D(2023, 2, 10)], "month", "end") == [D(2024, 2, 29), D(2023, 2, 28)]


def test_multi_day_and_week_buckets_match_python(spark):
    days = [D(1965, 1, 1) + dt.timedelta(days=i * 37) for i in range(600)]
    got5 = labels(spark, days, "5 days")
    got2w = labels(spark, days, "2 weeks")
    epoch = D(1970, 1, 1)
    for d, a, b in zip(days, got5, got2w):
        k = (d - epoch).days
        assert a == epoch + dt.timedelta(days=k - k % 5)
        assert b == epoch + dt.timedelta(days=k - (k - 3) % 14)


def test_month_offsets_clamp(spark):
    df = one_col(spark, [D(2011, 1, 31), D(2024, 2, 29)], T.DateType())
    out = df.select(
        add_period(F.col("t"), "month", T.DateType()).alias("m"), add_period(F.col("t"), "year", T.DateType(), -1).alias("y")
    ).collect()
    assert [tuple(r) for r in out] == [(D(2011, 2, 28), D(2010, 1, 31)), (D(2024, 3, 29), D(2023, 2, 28))]


def test_hour_floor_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = dt.datetime(2024, 3, 10, 2, 30)
        assert labels(spark, [t], "hour", dtype=T.TimestampNTZType()) == [dt.datetime(2024, 3, 10, 2, 0)]
        secs = one_col(spark, [t], T.TimestampNTZType()).select(epoch_seconds(F.col("t"))).first()[0]
        assert secs == 1710037800
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_timestamp_month_offset_keeps_time(spark):
    t = dt.datetime(2011, 1, 31, 13, 45)
    out = one_col(spark, [t], T.TimestampNTZType()).select(add_period(F.col("t"), "month", T.TimestampNTZType())).first()[0]
    assert out == dt.datetime(2011, 2, 28, 13, 45)


def test_partial_bounds_cover_whole_period():
    assert partial_bounds("2019-12", "2019-12") == (dt.datetime(2019, 12, 1), dt.datetime(2020, 1, 1))
    assert partial_bounds(None, "2011") == (None, dt.datetime(2012, 1, 1))
    assert period("quarter").n == 3 and period("6 weeks").unit == "week"
    with pytest.raises(ValueError):
        period("fortnights")


def test_parse_hour_forms(spark):
    # made-up hour texts, including junk and impossible times
    texts = ["2019050813", "2019-05-08-13", " 2019050813 ", "2019023001", "2019050824", "junk", "(not set)", "", None]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = [r[0] for r in df.select(parse_hour(F.col("s"))).collect()]
    h = dt.datetime(2019, 5, 8, 13)
    assert got == [h, h, h, None, None, None, None, None, None]


def test_zoned_timestamps_bucket_by_session_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 03:30:00",), ("2024-11-03 01:30:00",)], "s string").select(
            F.to_timestamp("s").alias("t")
        )
        out = df.select(
            F.date_format(bucket(F.col("t"), "hour", T.TimestampType()), "yyyy-MM-dd HH:mm").alias("h"),
            F.date_format(bucket(F.col("t"), "month", T.TimestampType()), "yyyy-MM-dd HH:mm").alias("m"),
            F.date_format(add_period(F.col("t"), "day", T.TimestampType()), "yyyy-MM-dd HH:mm").alias("d"),
        ).collect()
        assert [tuple(r) for r in out] == [
            ("2024-03-10 03:00", "2024-03-01 00:00", "2024-03-11 03:30"),
            ("2024-11-03 01:00", "2024-11-01 00:00", "2024-11-04 01:30"),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
