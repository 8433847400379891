"""Shop revenue jobs: weekly loads merged, rolled up by month and quarter, spread to days.

Weekly revenue is loaded repeatedly: rows are copied, restated with a later load
time, and some weeks are booked on the Monday after their Sunday.  Kept weeks
are one row per (site, week label): the latest load, ties to the greatest
revenue, NaN read as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.functions.periods import floor_time
from kairos.functions.scalars import nan_to_null
from kairos.operators.aggregate import summarise_by_time
from kairos.operators.correlation import lagged_products
from kairos.operators.holidays import nyse_holidays, year_span
from kairos.operators.join import join_by_time
from kairos.operators.latest import latest_per_key, merge_latest
from kairos.operators.pad import pad_by_time, time_spine
from kairos.operators.reshape import pivot_longer
from kairos.operators.window import mutate_by_time
from kairos.plans.traffic import MEASURES, daily_traffic_series, kept_hours, web_hours
from kairos.session import new_table_path
from kairos.sources.tables import read_table
from kairos.sources.versions import merge_into

WEEK_KEYS = ("property_id", "purchased_at")
LOAD_ORDER = ("loaded_at", "revenue")
MEDIAN_ACCURACY = 10000


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw weekly revenue loads, read with their declared schema."""
    return read_table(spark, data_dir, "weekly_revenue")


def kept_weeks(raw: DataFrame) -> DataFrame:
    """One row per (property_id, purchased_at): the latest load's revenue."""
    rows = raw.withColumn("revenue", nan_to_null(F.col("revenue")))
    return latest_per_key(rows, WEEK_KEYS, LOAD_ORDER)


def merge_weeks(table: DataFrame, load: DataFrame) -> DataFrame:
    """Upsert a raw load into a kept-weeks table; idempotent and order-free."""
    rows = load.withColumn("revenue", nan_to_null(F.col("revenue")))
    return merge_latest(table, rows, WEEK_KEYS, LOAD_ORDER)


def upsert_weeks(table: str, load: DataFrame) -> DataFrame:
    """Merge a raw load into the stored weekly table in folder ``table`` and return its new version."""
    return merge_into(table, load, kept_weeks)


def monthly_revenue(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    kept = kept_weeks(weekly_revenue(spark, data_dir))
    return summarise_by_time(kept, {"revenue": F.sum("revenue")}, "purchased_at", "month", ["property_id"], mode=mode)


def weekly_sums(kept: DataFrame) -> DataFrame:
    """Revenue per site and Sunday-start week (NULL when every row of the week is NULL)."""
    return summarise_by_time(kept, {"revenue": F.sum("revenue")}, "purchased_at", "1 week", ["property_id"])


def daily_spread(kept: DataFrame) -> DataFrame:
    """Daily revenue: each day carries its week's total divided by 7, 0 for an empty week.

    Days run from the first day of the month of each site's first week to its
    last week label; the last week keeps only its days up to that label.  Plan:
    weekly sums and per-site bounds are two aggregates of the kept weeks, the
    days come from a generated spine, and one equi-join on (site, week) spreads
    the totals.
    """
    rows = kept.select("property_id", "purchased_at", "revenue")
    dtype = rows.schema["purchased_at"].dataType
    weekly = rows.groupBy(
        F.col("property_id").alias("__site"), floor_time(F.col("purchased_at"), "1 week", dtype).alias("__week")
    ).agg(F.sum("revenue").alias("__total"))
    bounds = rows.groupBy("property_id").agg(
        F.trunc(F.min("purchased_at"), "month").alias("__lo"), F.max("purchased_at").alias("__hi")
    )
    days = time_spine(bounds, ["property_id"], F.col("__lo"), F.col("__hi"), "day", dtype, "purchased_at")
    week = floor_time(F.col("purchased_at"), "1 week", dtype)
    joined = days.join(weekly, (F.col("property_id") == F.col("__site")) & (week == F.col("__week")), "left")
    return joined.select("property_id", "purchased_at", (F.coalesce(F.col("__total"), F.lit(0.0)) / F.lit(7.0)).alias("revenue"))


# ---------------------------------------------------------------------------
# Jobs over a data folder


def revenue_restatement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly revenue table after merging every load into a new stored table."""
    return upsert_weeks(new_table_path(spark, "weekly_revenue"), weekly_revenue(spark, data_dir))


def revenue_monthly_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per site and calendar month, labelled with the month's first day."""
    return monthly_revenue(spark, data_dir, "floor")


def revenue_monthly_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per site and calendar month, labelled with the next month's first day."""
    return monthly_revenue(spark, data_dir, "ceiling")


def revenue_monthly_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per site grouped by the nearer month boundary of each week."""
    return monthly_revenue(spark, data_dir, "round")


def revenue_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per site and calendar month, labelled with the month's last day."""
    return monthly_revenue(spark, data_dir, "end")


def revenue_monthly_mean_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's revenue beside its month's mean, in long form."""
    kept = kept_weeks(weekly_revenue(spark, data_dir)).select("property_id", "purchased_at", "revenue")
    wide = mutate_by_time(kept, {"revenue_mean": F.avg("revenue")}, "purchased_at", "month", ["property_id"])
    return pivot_longer(wide, ["revenue", "revenue_mean"], ["property_id", "purchased_at"])


def revenue_quarter_mean_median_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's revenue beside its quarter's mean and median, in long form."""
    kept = kept_weeks(weekly_revenue(spark, data_dir)).select("property_id", "purchased_at", "revenue")
    wide = mutate_by_time(
        kept,
        {"revenue_mean": F.avg("revenue"), "revenue_median": F.median("revenue").cast("double")},
        "purchased_at",
        "quarter",
        ["property_id"],
    )
    return pivot_longer(wide, ["revenue", "revenue_mean", "revenue_median"], ["property_id", "purchased_at"])


def revenue_quarter_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median weekly revenue per site and quarter (rank error below 1%).

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    summaries across partitions, so a huge quarter never gathers in one place.
    """
    kept = kept_weeks(weekly_revenue(spark, data_dir)).where(F.col("revenue").isNotNull())
    out = summarise_by_time(
        kept,
        {"n": F.count("revenue"), "median_approx": F.percentile_approx("revenue", 0.5, MEDIAN_ACCURACY)},
        "purchased_at",
        "quarter",
        ["property_id"],
    )
    return out.withColumnRenamed("purchased_at", "quarter")


def revenue_weekly_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue per site on a regular Sunday grid, missing weeks as 0."""
    weekly = weekly_sums(kept_weeks(weekly_revenue(spark, data_dir)))
    return pad_by_time(weekly, "purchased_at", "1 week", ["property_id"], pad_value=0.0)


def revenue_daily_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue spread evenly over the days of each week, per site."""
    return daily_spread(kept_weeks(weekly_revenue(spark, data_dir)))


def revenue_traffic_ccf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlation of daily spread revenue with daily sessions per site, by lag."""
    spread = revenue_daily_spread(spark, data_dir)
    sessions = daily_traffic_series(spark, data_dir).select("property_id", "dateHour", "sessions")
    both = join_by_time(spread, sessions, "purchased_at", "dateHour", ["property_id"], "inner")
    both = both.where(F.col("sessions").isNotNull())
    out = lagged_products(both, "revenue", ["sessions"], "purchased_at", ["property_id"])
    return out.select("property_id", "lag", F.col("ccf_sessions").alias("ccf"))


def traffic_weekly_revenue_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly traffic totals beside weekly revenue per site, on Sunday-start weeks."""
    revenue = weekly_sums(kept_weeks(weekly_revenue(spark, data_dir))).withColumnRenamed("purchased_at", "week")
    kept = kept_hours(web_hours(spark, data_dir))
    traffic = summarise_by_time(
        kept.withColumn("week", F.col("hour").cast("date")), {m: F.sum(m) for m in MEASURES}, "week", "1 week", ["property_id"]
    )
    joined = revenue.join(traffic, ["property_id", "week"], "full")
    return joined.select("property_id", "week", "revenue", *MEASURES)


def nyse_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYSE holidays of every year spanned by the weekly revenue data."""
    years = year_span(weekly_revenue(spark, data_dir).select("purchased_at"), "purchased_at")
    return nyse_holidays(years)


def revenue_daily_upsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept weekly revenue on a daily grid per site from the first day of its first month; inserted days are NULL."""
    kept = kept_weeks(weekly_revenue(spark, data_dir)).select("property_id", "purchased_at", "revenue")
    first = kept.groupBy("property_id").agg(F.trunc(F.min("purchased_at"), "month").alias("purchased_at"))
    starts = first.join(kept.select("property_id", "purchased_at"), ["property_id", "purchased_at"], "left_anti")
    anchored = kept.unionByName(starts.withColumn("revenue", F.lit(None).cast("double")))
    return pad_by_time(anchored, "purchased_at", "day", ["property_id"])


def revenue_with_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept week with its site's mean revenue over the same calendar month."""
    kept = kept_weeks(weekly_revenue(spark, data_dir)).select("property_id", "purchased_at", "revenue")
    return mutate_by_time(kept, {"revenue_mean": F.avg("revenue")}, "purchased_at", "month", ["property_id"])


def revenue_per_session_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue per session per site on Sunday weeks; NULL when sessions are 0 or missing."""
    weekly = traffic_weekly_revenue_join(spark, data_dir)
    ratio = F.try_divide(F.col("revenue"), F.col("sessions").cast("double"))
    return weekly.select("property_id", "week", "revenue", "sessions", F.when(F.col("sessions") != 0, ratio).alias("revenue_per_session"))
