"""Validated loads, upserts and streams: their laws on the test tables and on built rows."""

from __future__ import annotations

import math
import os
import shutil
from pyspark.sql import functions as F

from kairos.plans import members, optins, revenue, traffic
from kairos.streaming import jobs as streaming


def data(data_root):
    return os.path.join(data_root, "odd")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_quarantine_plus_valid_rows_is_the_input(spark, data_root):
    raw = members.members(spark, data(data_root))
    valid = raw.where(members.rejection_reason().isNull()).count()
    assert members.member_export_quarantine(spark, data(data_root)).count() + valid == raw.count()
    ids = {r.member_id for r in raw.select("member_id").distinct().collect()}
    assert {r.member_id for r in members.member_export_load(spark, data(data_root)).select("member_id").collect()} <= ids


def test_member_merge_is_order_free_and_idempotent(spark, data_root):
    raw = members.members(spark, data(data_root))
    first, second = raw.where(F.col("last_changed") < "2023-01-01"), raw.where(F.col("last_changed") >= "2023-01-01")
    empty = spark.createDataFrame([], members.current_members(members.valid_members(raw)).schema)
    a = members.merge_members(members.merge_members(empty, first), second)
    b = members.merge_members(members.merge_members(empty, second), first)
    c = members.merge_members(a, second)
    whole = members.member_current_upsert(spark, data(data_root))
    assert rows(a) == rows(b) == rows(c) == rows(whole)


def test_snapshot_after_every_change_is_the_current_table(spark, data_root):
    valid = members.valid_members(members.members(spark, data(data_root)))
    assert rows(members.snapshot_as_of(valid, "2100-01-01")) == rows(members.current_members(valid))


def test_hour_and_week_merges_are_order_free(spark, data_root):
    raw = traffic.web_hours(spark, data(data_root))
    early, late = raw.where(F.col("extracted_at") < "2023-06-01"), raw.where(F.col("extracted_at") >= "2023-06-01")
    empty = spark.createDataFrame([], traffic.kept_hours(raw).schema)
    ab = traffic.merge_hours(traffic.merge_hours(empty, late), early)
    assert rows(ab) == rows(traffic.traffic_hours_load(spark, data(data_root)))
    weeks = revenue.weekly_revenue(spark, data(data_root))
    empty_w = spark.createDataFrame([], weeks.schema)
    twice = revenue.merge_weeks(revenue.merge_weeks(empty_w, weeks), weeks)
    assert rows(twice) == rows(revenue.revenue_restatement_merge(spark, data(data_root)))


def test_approx_median_rank_is_within_one_percent(spark, data_root):
    approx = revenue.revenue_quarter_median_approx(spark, data(data_root)).collect()
    kept = revenue.kept_weeks(revenue.weekly_revenue(spark, data(data_root))).where(F.col("revenue").isNotNull())
    values = {}
    for r in kept.select("property_id", F.trunc("purchased_at", "quarter").alias("q"), "revenue").collect():
        values.setdefault((r.property_id, r.q), []).append(r.revenue)
    assert len(approx) == len(values)
    for r in approx:
        vals = sorted(values[(r.property_id, r.quarter)])
        n = len(vals)
        assert r.n == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.median_approx]
        assert any(abs(k - math.ceil(n / 2)) <= math.ceil(0.01 * n) for k in ranks)


SPLITS = {"optin_members": ("last_changed", "2022-06-01", "2023-06-01"), "web_hours": ("extracted_at", "2022-09-01", "2023-06-01")}


def write_parts(spark, src_dir, name, folder):
    """Write a table as three files split by a date column, oldest first, to feed a stream."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    column, t1, t2 = SPLITS[name]
    parts = [df.where(F.col(column) < t1), df.where((F.col(column) >= t1) & (F.col(column) < t2)), df.where(F.col(column) >= t2)]
    paths = []
    for i, part in enumerate(parts):
        out = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(out)
        paths.append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))
    return paths


def test_streams_resume_to_the_batch_result(spark, data_root, tmp_path):
    src = data(data_root)
    export = tmp_path / "export"
    files = {}
    for name in SPLITS:
        files[name] = write_parts(spark, src, name, str(tmp_path / f"staging-{name}"))
        os.makedirs(export / f"{name}.parquet")
        for i, f in enumerate(files[name][:2]):
            shutil.copy(f, export / f"{name}.parquet" / f"part-{i}.parquet")
    partial = streaming.member_current_stream(spark, str(export), files_per_batch=1).count()
    streaming.optins_daily_stream(spark, str(export)).count()
    streaming.traffic_daily_stream(spark, str(export)).count()
    for name in SPLITS:
        shutil.copy(files[name][2], export / f"{name}.parquet" / "part-2.parquet")
    resumed = streaming.member_current_stream(spark, str(export))
    assert resumed.count() >= partial
    assert rows(resumed) == rows(members.member_current_upsert(spark, src))
    daily = optins.daily_optin_counts(members.members(spark, src))
    assert rows(streaming.optins_daily_stream(spark, str(export))) == rows(daily)
    assert rows(streaming.traffic_daily_stream(spark, str(export))) == rows(traffic.traffic_daily_series(spark, src))


def test_member_tables_are_written_once(spark, data_root, tmp_path):
    import pytest

    out = str(tmp_path / "members-run")
    members.write_member_tables(spark, data(data_root), out)
    counts = {name: spark.read.parquet(f"{out}/{name}").count() for name in ("members", "quarantine", "current")}
    assert counts["members"] == members.member_export_load(spark, data(data_root)).count()
    assert counts["current"] == members.member_current_upsert(spark, data(data_root)).count()
    with pytest.raises(Exception):
        members.write_member_tables(spark, data(data_root), out)


def test_runner_writes_a_job_to_a_new_folder(spark, data_root, tmp_path):
    from kairos import run

    out = str(tmp_path / "peaks")
    assert run.main(["optins_peak_days", "--data", data(data_root), "--out", out]) == 0
    assert spark.read.parquet(out).count() == optins.optins_peak_days(spark, data(data_root)).count()
    assert "optins_daily_series" in run.jobs()
