"""Web-traffic jobs: hourly analytics extracts turned into clean hourly and daily series.

The hourly export stores its hour as text in two forms, with junk, impossible
times, outages and re-extracted hours.  Kept hours are the parseable ones, one
per (site, hour): the latest extract, ties to the greatest page views, then
sessions, then organic searches.  Everything downstream starts from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.functions.arrays import mad_limit
from kairos.functions.scalars import log1p, parse_hour, time_as_number, weekday_label, weekday_number
from kairos.operators.aggregate import summarise_by_time
from kairos.operators.backtest import backtest_forecast
from kairos.operators.correlation import acf_pacf, lagged_products
from kairos.operators.forecast import forecast, trend_fit, trend_predict
from kairos.operators.holidays import holiday_features, nyse_features, nyse_flags
from kairos.operators.index import extend_series, future_frame
from kairos.operators.join import join_by_time
from kairos.operators.latest import latest_per_key, merge_latest
from kairos.operators.pad import pad_by_time, series_bounds, time_spine
from kairos.operators.profile import missing_profile
from kairos.operators.regression import least_squares
from kairos.operators.reshape import add_constant, column_range, mutate_across, pivot_longer
from kairos.operators.seasonal import seasonal_estimates
from kairos.operators.smooth import smooth_trend
from kairos.operators.window import cap_by_time, standardize
from kairos.plans.optins import daily_optin_series
from kairos.plans.members import members
from kairos.session import new_table_path
from kairos.sources.loads import LoadedTable
from kairos.sources.tables import read_table
from kairos.sources.versions import merge_into, write_version

MEASURES = ("pageViews", "organicSearches", "sessions")
HOUR_ORDER = ("extracted_at", "pageViews", "sessions", "organicSearches")
JOIN_PAD_START = "2022-01"
FORECAST_HORIZON = "2 months"
CLOSURE_CALENDAR = "support"
JOINED_MEASURES = ("optins", *MEASURES)


def web_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw hourly export, read with its declared schema."""
    return read_table(spark, data_dir, "web_hours")


def parsed_hours(raw: DataFrame) -> DataFrame:
    """Raw rows with their parsed ``hour`` (NULL when missing or unparseable)."""
    return raw.withColumn("hour", parse_hour(F.col("dateHour")))


def hour_rows(raw: DataFrame) -> DataFrame:
    """The rows with a parseable hour: property_id, hour, measures and extracted_at.

    The parsed hour is produced by a generator: a filter on a generated column
    stays above it, so the parse runs once per row instead of being copied into
    the pushed-down NULL filter as well.
    """
    hour = F.explode(F.array(parse_hour(F.col("dateHour")))).alias("hour")
    return raw.select("property_id", hour, *MEASURES, "extracted_at").where(F.col("hour").isNotNull())


def kept_hours(raw: DataFrame) -> DataFrame:
    """One row per (property_id, hour): the winning extract, measures as given."""
    return latest_per_key(hour_rows(raw), ["property_id", "hour"], HOUR_ORDER)


def merge_hours(table: DataFrame, extract: DataFrame) -> DataFrame:
    """Upsert a raw extract into a kept-hours table; newer extracts replace older values."""
    return merge_latest(table, kept_hours(extract), ["property_id", "hour"], HOUR_ORDER)


def upsert_hours(table: str, extract: DataFrame) -> DataFrame:
    """Merge a raw extract into the stored hourly table in folder ``table`` and return its new version."""
    return merge_into(table, hour_rows(extract), lambda rows: latest_per_key(rows, ["property_id", "hour"], HOUR_ORDER))


def quarantined_hours(raw: DataFrame) -> DataFrame:
    """Rows whose hour text is NULL or unparseable, with the reason."""
    rows = parsed_hours(raw).where(F.col("hour").isNull())
    reason = F.when(F.col("dateHour").isNull(), F.lit("null")).otherwise(F.lit("unparseable"))
    return rows.select("property_id", "dateHour", "extracted_at", reason.alias("reason"))


def daily_traffic(kept: DataFrame, by: str = "day") -> DataFrame:
    """Measures summed per site and period; the label is the period's first midnight."""
    sums = {m: F.sum(m) for m in MEASURES}
    out = summarise_by_time(kept, sums, "hour", by, ["property_id"])
    return out.withColumnRenamed("hour", "dateHour")


def daily_traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic sums per site from the kept hours."""
    return daily_traffic(kept_hours(web_hours(spark, data_dir)))


def joined_optins_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site with a list: the list's opt-ins padded from 2022-01, beside the site's daily traffic."""
    series = daily_optin_series(members(spark, data_dir), start=JOIN_PAD_START)
    sites = read_table(spark, data_dir, "properties").where(F.col("list_id").isNotNull()).select("property_id", "list_id")
    left = sites.join(series, "list_id", "inner").select("property_id", "optin_time", "optins")
    daily = daily_traffic_series(spark, data_dir)
    return join_by_time(left, daily, "optin_time", "dateHour", ["property_id"], "left")


def cleaned_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with no missing measure."""
    return joined_optins_traffic(spark, data_dir).na.drop("any", subset=list(JOINED_MEASURES))


def logged_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned joined rows with every measure replaced by log(1 + x)."""
    return mutate_across(cleaned_joined(spark, data_dir), JOINED_MEASURES, log1p)


# ---------------------------------------------------------------------------
# Jobs over a data folder


def traffic_hours_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hourly table: one row per site and parsed hour, the latest extract."""
    return kept_hours(web_hours(spark, data_dir))


def traffic_hours_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows whose hour text is missing or unparseable."""
    return quarantined_hours(web_hours(spark, data_dir))


def traffic_hours_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly table after upserting the whole export into a new stored table."""
    return upsert_hours(new_table_path(spark, "traffic_hours"), web_hours(spark, data_dir))


def traffic_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views, organic searches and sessions per site."""
    return daily_traffic_series(spark, data_dir)


def traffic_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month traffic sums per site, labelled with the month's first midnight."""
    return daily_traffic(kept_hours(web_hours(spark, data_dir)), "month")


def traffic_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: hours expected over the site's span and hours that arrived."""
    kept = kept_hours(web_hours(spark, data_dir))
    bounds = series_bounds(kept, "hour", ["property_id"])
    first_day, last_day = F.col("__lo").cast(T.DateType()), F.col("__hi").cast(T.DateType())
    days = time_spine(
        bounds.select("property_id", "__lo", "__hi"), ["property_id"], first_day, last_day, "day", T.DateType(), "day"
    )
    days = days.join(bounds, "property_id", "inner")
    start_hour = F.when(F.col("day") == F.col("__lo").cast(T.DateType()), F.hour("__lo")).otherwise(F.lit(0))
    end_hour = F.when(F.col("day") == F.col("__hi").cast(T.DateType()), F.hour("__hi")).otherwise(F.lit(23))
    expected = days.select("property_id", "day", (end_hour - start_hour + 1).cast("int").alias("hours_expected"))
    present = kept.groupBy("property_id", F.col("hour").cast(T.DateType()).alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("hours_present")
    )
    out = expected.join(present, ["property_id", "day"], "left")
    return out.select("property_id", "day", "hours_expected", F.coalesce("hours_present", F.lit(0)).alias("hours_present"))


def traffic_hourly_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's hourly series made regular; inserted hours have NULL measures."""
    kept = kept_hours(web_hours(spark, data_dir)).select("property_id", F.col("hour").alias("dateHour"), *MEASURES)
    return pad_by_time(kept, "dateHour", "hour", ["property_id"])


def optins_traffic_daily_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's daily traffic on its list's padded daily opt-ins."""
    return joined_optins_traffic(spark, data_dir)


def optins_traffic_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the joined opt-in and traffic table."""
    return missing_profile(joined_optins_traffic(spark, data_dir))


def traffic_log1p_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned joined measures with log(1 + x) applied twice."""
    once = logged_joined(spark, data_dir)
    return mutate_across(once, JOINED_MEASURES, log1p)


def traffic_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transformed joined measures standardised per site."""
    return standardize(logged_joined(spark, data_dir), JOINED_MEASURES, ["property_id"])


def traffic_long_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transformed joined measures in long form with a smoothed trend per site and measure."""
    long = pivot_longer(logged_joined(spark, data_dir), JOINED_MEASURES, ["property_id", "optin_time"])
    return smooth_trend(long, "value", "optin_time", ["property_id", "name"])


def optins_traffic_ccf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlation of log opt-ins with each log traffic measure per site, by lag."""
    wide = lagged_products(logged_joined(spark, data_dir), "optins", MEASURES, "optin_time", ["property_id"])
    long = wide.unpivot(["property_id", "lag"], [f"ccf_{m}" for m in MEASURES], "variable", "ccf")
    return long.select("property_id", F.regexp_replace("variable", "^ccf_", "").alias("variable"), "lag", "ccf")


def optins_acf_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF, PACF, band and cross-correlations of log daily opt-ins per site."""
    return acf_pacf(logged_joined(spark, data_dir), "optins", "optin_time", ["property_id"], predictors=MEASURES)


def traffic_future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future days for the two months after each site's last daily traffic row."""
    daily = daily_traffic_series(spark, data_dir).select("property_id", "dateHour")
    return future_frame(daily, "dateHour", ["property_id"], FORECAST_HORIZON, by="day")


def pageviews_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend-plus-weekday coefficients of daily page views per site."""
    return trend_fit(daily_traffic_series(spark, data_dir), "pageViews", "dateHour", ["property_id"])


def pageviews_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views per site with a two-month forecast after them."""
    return forecast(daily_traffic_series(spark, data_dir), "pageViews", "dateHour", ["property_id"], FORECAST_HORIZON)


def holiday_signature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic tagged with NYSE holiday features."""
    return nyse_features(daily_traffic_series(spark, data_dir), "dateHour")


def closure_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic tagged with the support closure calendar."""
    daily = daily_traffic_series(spark, data_dir)
    closures = read_table(spark, data_dir, "closure_days").where(F.col("calendar") == CLOSURE_CALENDAR)
    return holiday_features(daily, "dateHour", closures, date_col="closure_date")


def pageviews_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-view history of each site: site, day and page views only."""
    return daily_traffic_series(spark, data_dir).select("property_id", "dateHour", "pageViews")


def traffic_measure_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic keyed by site and day with the measure columns picked by position range."""
    daily = daily_traffic_series(spark, data_dir)
    return daily.select("property_id", "dateHour", *column_range(daily, "pageViews", "sessions"))


def pageviews_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-view history tagged with a constant ``type`` of 'actual', ready to append forecasts to."""
    return add_constant(pageviews_history(spark, data_dir), "type", "actual")


def traffic_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic with the regressors of the trend model: epoch seconds, weekday number and label."""
    daily = daily_traffic_series(spark, data_dir)
    day = F.col("dateHour")
    return daily.select(
        "property_id",
        "dateHour",
        "pageViews",
        time_as_number(day).alias("t"),
        weekday_number(day).alias("weekday"),
        weekday_label(day).alias("weekday_label"),
    )


def pageviews_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend-plus-weekday page-view predictions for the two months after each site's last day."""
    both = forecast(daily_traffic_series(spark, data_dir), "pageViews", "dateHour", ["property_id"], FORECAST_HORIZON)
    return both.where(F.col("type") == "prediction").select("property_id", "dateHour", F.col("pageViews").alias("prediction"))


def traffic_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily page views and sessions per site and weekday (1 = Sunday) over each site's history.

    The seasonality behind the weekday terms of the forecasts: one partial
    aggregate of the daily series, at most seven rows per site.
    """
    daily = daily_traffic_series(spark, data_dir)
    return daily.groupBy("property_id", weekday_number(F.col("dateHour")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("pageViews").alias("mean_pageViews"),
        F.avg("sessions").alias("mean_sessions"),
    )


def traffic_spikes_capped(spark: SparkSession, data_dir: str, limit: Callable[[Column], Column] = mad_limit) -> DataFrame:
    """Daily traffic with every measure capped at what ``limit`` makes of its site's month.

    By default that is the median plus three robust standard deviations.
    """
    daily = daily_traffic_series(spark, data_dir)
    measures = column_range(daily, MEASURES[0], MEASURES[-1])
    return cap_by_time(mutate_across(daily, measures, lambda c: c.cast("double")), limit, measures, "dateHour", "month", ["property_id"])


def network_traffic(kept: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly traffic of all sites together on the UTC clock; ``sites`` gives each site's time zone.

    A local hour that a clock change skips or repeats has the offset from before the change.
    """
    zoned = kept.join(sites.select("property_id", "time_zone"), "property_id")
    utc = F.convert_timezone(F.col("time_zone"), F.lit("UTC"), F.col("hour"))
    sums = {m: F.sum(m) for m in MEASURES}
    of_site = summarise_by_time(zoned.withColumn("hour", utc), sums, "hour", "hour", ["property_id"])
    return of_site.groupBy("hour").agg(F.count(F.lit(1)).alias("sites"), *[c.alias(m) for m, c in sums.items()])


def network_traffic_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic of the whole network per UTC hour, from hours that each site reports in its own time zone."""
    return network_traffic(kept_hours(web_hours(spark, data_dir)), read_table(spark, data_dir, "properties"))


def optins_traffic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the least-squares fit of log daily opt-ins on all log traffic measures together."""
    return least_squares(logged_joined(spark, data_dir), "optins", MEASURES, ["property_id"])


def pageviews_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and month, how well the page-view forecast would have predicted that month and the next."""
    return backtest_forecast(daily_traffic_series(spark, data_dir), "pageViews", "dateHour", ["property_id"])


def traffic_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table of every site: its history and next two months with time, weekday and a 0/1 column per NYSE holiday."""
    daily = daily_traffic_series(spark, data_dir).select("property_id", "dateHour", "pageViews")
    rows = extend_series(daily, "dateHour", ["property_id"], FORECAST_HORIZON)
    day = F.col("dateHour")
    timed = rows.select(
        "property_id", "dateHour", "type", "pageViews", time_as_number(day).cast("long").alias("t"), weekday_number(day).alias("weekday")
    )
    return nyse_flags(timed, "dateHour")


def hourly_table(folder: str) -> LoadedTable:
    """The stored hourly table in ``folder``, partitioned by month, which takes the extracts month by month."""
    return LoadedTable(folder, ["property_id", "hour"], HOUR_ORDER, MEASURES, F.date_format(F.col("hour").cast("date"), "yyyyMM"))


def load_extracts(folder: str, raw: DataFrame) -> DataFrame:
    """Merge a raw export into the stored hourly table in ``folder``, a calendar month of extracts at a time, and write the ledger.

    The ledger has a row per load: rows_read, rejected (without a usable hour), repeated (beaten by another row of the
    load), inserted, revised and unchanged.  Loads that are already in the table are not merged again.
    """
    spark, table = raw.sparkSession, hourly_table(f"{folder}/hours")
    month = F.date_format(F.col("extracted_at").cast("date"), "yyyyMM").cast("int").alias("load")
    # written once by load, so that each merge reads its own extracts only
    hours = parsed_hours(raw).select("property_id", "hour", *MEASURES, "extracted_at", month)
    hours = write_version(hours, f"{folder}/extracts", partition_by="load")
    read = [F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("hour").isNull()).alias("rejected")]
    counts = hours.groupBy("load").agg(*read)
    for load, parts in sorted(hours.groupBy("load").agg(F.collect_set(table.part)).collect()):
        table.merge(hours.where((F.col("load") == load) & F.col("hour").isNotNull()).drop("load"), load, set(parts))
    ledger = counts.join(table.changes(spark), "load", "left").na.fill(0, ["inserted", "revised", "unchanged"])
    merged = F.col("inserted") + F.col("revised") + F.col("unchanged")
    ledger = ledger.select(
        F.make_date(F.floor(F.col("load") / 100).cast("int"), F.col("load") % 100, F.lit(1)).alias("load_month"),
        "rows_read", "rejected", (F.col("rows_read") - F.col("rejected") - merged).alias("repeated"), "inserted", "revised", "unchanged",
    )
    return write_version(ledger, f"{folder}/ledger")


def traffic_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month's analytics extract did to a new stored hourly table."""
    return load_extracts(new_table_path(spark, "traffic_loads"), web_hours(spark, data_dir))


def filled_days(kept: DataFrame) -> DataFrame:
    """Daily traffic per site with the values of missing hours estimated from the same hour of the weeks around them.

    ``hours_missing`` counts the day's hours without a row between the site's first and last; ``pageViews_estimated`` is the
    part of the page views that was not measured.
    """
    hours = kept.select("property_id", "hour", *[F.col(m).cast("double").alias(m) for m in MEASURES], F.lit(True).alias("arrived"))
    padded = pad_by_time(hours, "hour", "hour", ["property_id"])
    both = seasonal_estimates(padded, MEASURES, "hour", ["property_id"])
    sums = {m: F.sum(F.coalesce(m, f"{m}_estimate")) for m in MEASURES}
    missing = {
        "hours_missing": F.count_if(F.col("arrived").isNull()).cast("int"),
        "pageViews_estimated": F.coalesce(F.sum("pageViews_estimate"), F.lit(0.0)),
    }
    return summarise_by_time(both, sums | missing, "hour", "day", ["property_id"]).withColumnRenamed("hour", "dateHour")


def traffic_outages_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic as it would have been without tracking outages, after writing it to a new stored table."""
    return write_version(filled_days(kept_hours(web_hours(spark, data_dir))), new_table_path(spark, "traffic_filled"))


def holiday_adjusted(daily: DataFrame) -> DataFrame:
    """Daily page views per site divided by the effect of the day's NYSE holiday, 1 on other days.

    A holiday's effect is what all sites had on it in all years, over what their trend and weekdays on other days let expect.
    """
    tagged = nyse_features(daily.select("property_id", "dateHour", "pageViews"), "dateHour").drop("is_holiday")
    usual = tagged.withColumn("pageViews", F.when(F.col("holiday_name").isNull(), F.col("pageViews")))
    model = trend_fit(usual, "pageViews", "dateHour", ["property_id"])
    holidays = tagged.where("holiday_name IS NOT NULL AND pageViews IS NOT NULL")
    expected = trend_predict(holidays, model, "dateHour", ["property_id"], "expected").where("expected IS NOT NULL")
    seen, foreseen = F.sum("pageViews"), F.sum("expected")
    effects = expected.groupBy("holiday_name").agg(F.when((seen > 0) & (foreseen > 0), seen / foreseen).alias("effect"))
    # a row per holiday of the exchange's calendar, so always small
    rows = tagged.join(F.broadcast(effects), "holiday_name", "left")
    effect = F.when(F.col("holiday_name").isNull(), F.lit(1.0)).otherwise(F.col("effect"))
    return rows.select("property_id", "dateHour", "pageViews", "holiday_name", effect.alias("effect"), (F.col("pageViews") / effect).alias("adjusted"))


def traffic_holiday_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views per site, adjusted for what each NYSE holiday does to them across all sites.

    The days are needed three times over, so they are stored first; the far larger hourly table is then read once.
    """
    daily = daily_traffic_series(spark, data_dir).select("property_id", "dateHour", "pageViews")
    return holiday_adjusted(write_version(daily, new_table_path(spark, "traffic_days")))
