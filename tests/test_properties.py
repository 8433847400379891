"""Property tests: bucket laws, totals kept by roll-ups, and results independent of partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.functions.periods import bucket
from kairos.operators.aggregate import summarise_by_time
from kairos.operators.pad import pad_by_time

PERIODS = ["day", "3 days", "week", "2 weeks", "month", "quarter", "year", "5 months"]
dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(days=st.lists(dates, min_size=1, max_size=30), by=st.sampled_from(PERIODS))
def test_floor_le_day_lt_ceiling(spark, days, by):
    df = spark.createDataFrame([(d,) for d in days], T.StructType([T.StructField("d", T.DateType())]))
    dtype = T.DateType()
    out = df.select("d", bucket(F.col("d"), by, dtype).alias("lo"), bucket(F.col("d"), by, dtype, "ceiling").alias("hi"))
    for r in out.collect():
        assert r.lo <= r.d < r.hi


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), dates, st.integers(-1000, 1000)), min_size=1, max_size=40),
    by=st.sampled_from(PERIODS),
)
def test_rollups_keep_totals_and_ignore_partitioning(spark, rows, by):
    df = spark.createDataFrame(rows, "k string, d date, v long")
    one = summarise_by_time(df, {"v": F.sum("v")}, "d", by, ["k"])
    many = summarise_by_time(df.repartition(7), {"v": F.sum("v")}, "d", by, ["k"])
    assert sorted(one.collect(), key=str) == sorted(many.collect(), key=str)
    assert sum(r.v for r in one.collect()) == sum(v for _, _, v in rows)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.dates(dt.date(2020, 1, 1), dt.date(2020, 3, 1)), st.integers(0, 9)), min_size=1, max_size=25))
def test_padding_keeps_every_row_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k string, d date, v long")
    once = pad_by_time(df, "d", keys=["k"], pad_value=0)
    assert sorted(once.collect(), key=str) == sorted(pad_by_time(once, "d", keys=["k"], pad_value=0).collect(), key=str)
    original = sorted(map(tuple, df.collect()), key=str)
    kept = sorted((tuple(r) for r in once.collect() if tuple(r) in set(original)), key=str)
    assert sorted(set(original), key=str) == sorted(set(kept), key=str)
    assert once.count() == len(rows) + sum(
        (max(d for k2, d, _ in rows if k2 == k) - min(d for k2, d, _ in rows if k2 == k)).days + 1 - len({d for k2, d, _ in rows if k2 == k})
        for k in {k for k, _, _ in rows}
    )
