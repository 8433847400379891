"""Generated time indexes per site: fixed calendars built for every tracked web site.

Each job takes the site table as its key table and generates one index per
site, so the work grows with the number of sites and never passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kairos.operators.index import future_frame, make_index
from kairos.sources.tables import read_table

INDEX_YEAR = "2011"
INDEX_MONTH = "2011-01"
SERIES_LENGTH = 100


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tracked site: the key table of the generated indexes."""
    return read_table(spark, data_dir, "properties").select("property_id")


def numbered_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, 100 monthly dates from January 2011, each with its running number."""
    return make_index(sites(spark, data_dir), INDEX_YEAR, "month", SERIES_LENGTH, number_col="values")


def daily_index_from_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, 100 consecutive days from the first day of 2011."""
    return make_index(sites(spark, data_dir), INDEX_YEAR, "day", SERIES_LENGTH)


def period_index_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the days of January 2011."""
    return make_index(sites(spark, data_dir), INDEX_MONTH, "day")


def period_index_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the quarter starts of 2011."""
    return make_index(sites(spark, data_dir), INDEX_YEAR, "quarter")


def index_future_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the days of January 2011 extended one month into the future."""
    history = period_index_days(spark, data_dir)
    return future_frame(history, "date", ["property_id"], "1 month")


def index_future_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the quarters of 2011 extended by four quarterly steps."""
    history = period_index_quarters(spark, data_dir)
    return future_frame(history, "date", ["property_id"], 4)
