"""Opt-in series jobs: the member export turned into regular count series per list.

An opt-in is a distinct (list, member, opt-in day): repeated export rows and
newer versions of a member count once.  The distinct step shuffles on the full
(list, member, day) key, which spreads even a list holding a third of all rows
evenly; the per-day count that follows is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kairos.functions.periods import add_period, floor_time, literal, partial_bounds, shift_date
from kairos.operators.aggregate import summarise_by_time
from kairos.operators.correlation import acf_pacf
from kairos.operators.forecast import forecast
from kairos.operators.index import index_from_bounds
from kairos.operators.latest import latest_per_key
from kairos.operators.pad import pad_by_time, series_bounds, time_spine
from kairos.operators.smooth import smooth_trend
from kairos.operators.window import mutate_by_time
from kairos.plans.members import members, normalized_status

PAD_START = "2022-01"
SPIKE_NEXT_DAY = "2022-11-26"
ONE_MONTH = "2023-12"
SLICE_START = "2023-10"
SLICE_LENGTH = "6 weeks"
FORECAST_HORIZON = "2 months"


def optin_pairs(raw: DataFrame) -> DataFrame:
    """Distinct (list_id, member_id, optin_time) of rows with an opt-in day."""
    return raw.where(F.col("optin_time").isNotNull()).select("list_id", "member_id", "optin_time").distinct()


def daily_optin_counts(raw: DataFrame) -> DataFrame:
    """(list_id, optin_time, optins) for days with at least one opt-in."""
    return optin_pairs(raw).groupBy("list_id", "optin_time").agg(F.count(F.lit(1)).alias("optins"))


def daily_optin_series(raw: DataFrame, start: str | None = None) -> DataFrame:
    """Regular daily opt-in counts per list, empty days as 0, from ``start`` when given."""
    return pad_by_time(daily_optin_counts(raw), "optin_time", "day", ["list_id"], pad_value=0, start=start)


def daily_optin_slice(raw: DataFrame, start=None, end=None) -> DataFrame:
    """The padded daily opt-in series restricted to ``[start, end]`` (partial dates), computed from the slice.

    Equal to slicing the full padded series, but only rows inside the slice are
    de-duplicated and counted: the slice filter reaches the Parquet scan, and the
    lists' first and last days come from a narrow partial min/max aggregate.
    The grid is each list's own span clipped to the slice.
    """
    dtype = raw.schema["optin_time"].dataType
    lo, hi = partial_bounds(start, end)
    in_slice = F.lit(True)
    if lo is not None:
        in_slice = in_slice & (F.col("optin_time") >= literal(lo, dtype))
    if hi is not None:
        in_slice = in_slice & (F.col("optin_time") < literal(hi, dtype))
    counts = daily_optin_counts(raw.where(in_slice))
    bounds = series_bounds(raw.select("list_id", "optin_time"), "optin_time", ["list_id"])
    first = F.greatest(F.col("__lo"), literal(lo, dtype)) if lo is not None else F.col("__lo")
    last = F.least(F.col("__hi"), F.date_sub(literal(hi, dtype), 1)) if hi is not None else F.col("__hi")
    days = time_spine(bounds, ["list_id"], first, last, "day", dtype, "optin_time")
    joined = days.join(counts, ["list_id", "optin_time"], "left")
    return joined.select("list_id", "optin_time", F.coalesce(F.col("optins"), F.lit(0)).cast("long").alias("optins"))


def member_versions(raw: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """The latest row of each member among rows with an opt-in day, by ``order``."""
    rows = raw.where(F.col("optin_time").isNotNull()).withColumn("status", normalized_status(F.col("status")))
    return latest_per_key(rows, ["member_id"], order)


# ---------------------------------------------------------------------------
# Jobs over a data folder


def optins_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily opt-ins per list, every day from its first to its last opt-in."""
    return daily_optin_series(members(spark, data_dir))


def optins_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-ins per list and Sunday-start week (weeks without opt-ins absent)."""
    pairs = optin_pairs(members(spark, data_dir))
    return summarise_by_time(pairs, {"optins": F.count(F.lit(1))}, "optin_time", "1 week", ["list_id"])


def optins_daily_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily opt-ins per list and member rating, the rating of each member's latest row."""
    raw = members(spark, data_dir).where(F.col("optin_time").isNotNull())
    ratings = raw.groupBy("member_id").agg(
        F.max(F.struct("last_changed", "member_rating")).getField("member_rating").alias("member_rating")
    )
    pairs = raw.select("member_id", "list_id", "optin_time").distinct()
    tagged = pairs.join(ratings, "member_id", "inner")
    return tagged.groupBy("list_id", "member_rating", "optin_time").agg(F.count(F.lit(1)).alias("optins"))


def optins_rating_weekly_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly opt-ins per list and current rating, empty weeks inside a series as 0.

    Only the rating comes from a member's current version; its older opt-in days count as well.
    """
    raw = members(spark, data_dir).select("member_id", "last_changed", "status", "member_rating", "list_id", "optin_time")
    ratings = member_versions(raw, ("last_changed", "status", "member_rating")).select("member_id", "member_rating")
    dtype = raw.schema["optin_time"].dataType
    weeks = raw.where(F.col("optin_time").isNotNull()).select(
        "member_id", "list_id", floor_time(F.col("optin_time"), "1 week", dtype).alias("optin_time")
    )
    counted = weeks.distinct().join(ratings, "member_id").groupBy("list_id", "member_rating", "optin_time")
    weekly = counted.agg(F.count(F.lit(1)).alias("optins"))
    return pad_by_time(weekly, "optin_time", "1 week", ["list_id", "member_rating"], pad_value=0, fill_cols=["optins"])


def confirmations_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmations per list and Sunday-start week of the confirmation day."""
    rows = members(spark, data_dir).where(F.col("confirm_time").isNotNull())
    pairs = rows.select("list_id", "member_id", "confirm_time").distinct()
    return summarise_by_time(pairs, {"confirmations": F.count(F.lit(1))}, "confirm_time", "1 week", ["list_id"])


def unsubscribes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currently unsubscribed members per list and month of their unsubscribe day."""
    raw = members(spark, data_dir).select("member_id", "last_changed", "status", "member_rating", "list_id", "unsub_time")
    raw = raw.withColumn("status", normalized_status(F.col("status")))
    current = latest_per_key(raw, ["member_id"], ("last_changed", "status", "member_rating"))
    gone = current.where((F.col("status") == "unsubscribed") & F.col("unsub_time").isNotNull())
    monthly = summarise_by_time(
        gone.select("list_id", F.col("unsub_time").alias("month")), {"unsubscribes": F.count(F.lit(1))}, "month", "month", ["list_id"]
    )
    return monthly


def optins_padded_from_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily opt-ins per list padded with zeros from January 2022, earlier days kept."""
    return daily_optin_series(members(spark, data_dir), start=PAD_START)


def optins_after_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """The padded daily series from the day after the promotion burst onward."""
    return daily_optin_slice(members(spark, data_dir), start=SPIKE_NEXT_DAY)


def optins_one_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The padded daily series during December 2023."""
    return daily_optin_slice(members(spark, data_dir), start=ONE_MONTH, end=ONE_MONTH)


def optins_month_plus_six_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The padded daily series from October 2023 to six weeks after its first day."""
    end = shift_date(SLICE_START, SLICE_LENGTH)
    return daily_optin_slice(members(spark, data_dir), start=SLICE_START, end=end.isoformat())


def optins_quarter_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day of the padded series with its quarter's mean and median opt-ins."""
    series = optins_daily_series(spark, data_dir)
    return mutate_by_time(
        series,
        {"optins_mean": F.avg("optins"), "optins_median": F.median("optins").cast("double")},
        "optin_time",
        "quarter",
        ["list_id"],
    )


def optins_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from each list's first to its last opt-in."""
    pairs = members(spark, data_dir).where(F.col("optin_time").isNotNull()).select("list_id", "optin_time")
    return index_from_bounds(pairs, "optin_time", ["list_id"], "day")


def optin_date_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (member, opt-in day) shifted by calendar periods."""
    pairs = members(spark, data_dir).where(F.col("optin_time").isNotNull()).select("member_id", "optin_time").distinct()
    d, dtype = F.col("optin_time"), pairs.schema["optin_time"].dataType
    return pairs.select(
        "member_id",
        "optin_time",
        add_period(d, "6 weeks", dtype).alias("plus_6_weeks"),
        add_period(d, "day", dtype, -1).alias("minus_1_day"),
        add_period(d, "month", dtype).alias("plus_1_month"),
        add_period(d, "year", dtype, -1).alias("minus_1_year"),
    )


def optins_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily opt-ins per list with a two-month trend-plus-weekday forecast after them."""
    return forecast(optins_daily_series(spark, data_dir), "optins", "optin_time", ["list_id"], FORECAST_HORIZON)


def optins_daily_acf_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF, PACF and white-noise band of each list's padded daily opt-ins."""
    return acf_pacf(optins_daily_series(spark, data_dir), "optins", "optin_time", ["list_id"])


def optins_trend_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list's padded daily opt-ins with a local quadratic trend."""
    return smooth_trend(optins_daily_series(spark, data_dir), "optins", "optin_time", ["list_id"])


PEAK_DAYS = 3


def optins_country_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct opt-ins per list, country and calendar month; country codes trimmed and upper-cased.

    The country is that of the member's latest row, so each opt-in counts once.
    Members without one count under a NULL country, so monthly totals per list stay whole.
    """
    raw = members(spark, data_dir).where(F.col("optin_time").isNotNull())
    raw = raw.select("member_id", "list_id", "optin_time", "last_changed", F.upper(F.trim(F.col("cc"))).alias("cc"))
    countries = raw.groupBy("member_id").agg(F.max(F.struct("last_changed", "cc")).getField("cc").alias("cc"))
    rows = raw.select("member_id", "list_id", "optin_time").distinct().join(countries, "member_id")
    monthly = summarise_by_time(rows, {"optins": F.count(F.lit(1))}, "optin_time", "month", ["list_id", "cc"])
    return monthly.withColumnRenamed("optin_time", "month").select("list_id", "cc", "month", "optins")


def optins_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list's three busiest opt-in days (ties to the earlier day), with the day's share of the list's opt-ins.

    A top-k report over the daily counts: the ranking window runs per list over
    at most one row per calendar day.
    """
    daily = daily_optin_counts(members(spark, data_dir))
    per_list = Window.partitionBy("list_id")
    ranked = daily.withColumn("rank", F.row_number().over(per_list.orderBy(F.col("optins").desc(), F.col("optin_time"))))
    ranked = ranked.withColumn("share", F.col("optins") / F.sum("optins").over(per_list))
    return ranked.where(F.col("rank") <= PEAK_DAYS).select("list_id", F.col("rank").cast("int").alias("rank"), "optin_time", "optins", "share")


def optins_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct opt-ins per list and day, only days with opt-ins (no padding)."""
    return daily_optin_counts(members(spark, data_dir))


ROLLING_DAYS = 28


def optins_rolling_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day of the padded daily series with the sum of the list's opt-ins over the 28 days ending that day.

    The series is regular, so 28 days are 28 rows: a bounded sliding frame per
    list over at most one row per calendar day.  Days before the list's first
    opt-in count as none.
    """
    series = optins_daily_series(spark, data_dir)
    frame = Window.partitionBy("list_id").orderBy("optin_time").rowsBetween(-(ROLLING_DAYS - 1), 0)
    return series.withColumn("optins_28d", F.sum("optins").over(frame))
