"""Checks of the raw tables against each other, before series are built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.operators.reshape import bind_rows
from kairos.operators.rules import failing_rows, rule_counts
from kairos.plans.traffic import parsed_hours
from kairos.session import new_table_path
from kairos.sources.schemas import SCHEMAS
from kairos.sources.tables import read_table
from kairos.sources.versions import write_version


def _with_parent(rows: DataFrame, parent: DataFrame, key: str, *columns: str) -> DataFrame:
    """Rows beside columns of the row of ``parent`` that they refer to; ``__known`` is NULL where there is none."""
    found = parent.select(key, *[F.col(c).alias(f"__{c}") for c in columns], F.lit(True).alias("__known"))
    return rows.join(found, key, "left")


def _known(key: str) -> Column:
    return F.when(F.col(key).isNotNull(), F.col("__known").isNotNull())


def cross_checks(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """By source table: its rows with what they are compared with, and the rules they must keep."""
    lists, sites = read_table(spark, data_dir, "audiences"), read_table(spark, data_dir, "properties")
    optins, hours = read_table(spark, data_dir, "optin_members"), parsed_hours(read_table(spark, data_dir, "web_hours"))
    day = F.col("hour").cast("date")
    return {
        "optin_members": (
            _with_parent(optins, lists, "list_id", "created_on"),
            {
                "known_list": _known("list_id"),
                "optin_after_creation": F.col("optin_time") >= F.col("__created_on"),
                "confirm_after_optin": F.col("confirm_time") >= F.col("optin_time"),
                "unsub_after_optin": F.col("unsub_time") >= F.col("optin_time"),
            },
        ),
        "properties": (_with_parent(sites, lists, "list_id"), {"known_list": _known("list_id")}),
        "web_hours": (
            _with_parent(hours, sites, "property_id", "launched_on"),
            {"known_site": _known("property_id"), "traffic_after_launch": day >= F.col("__launched_on")},
        ),
        "weekly_revenue": (
            _with_parent(read_table(spark, data_dir, "weekly_revenue"), sites, "property_id"),
            {"known_site": _known("property_id"), "sunday_label": F.dayofweek("purchased_at") == 1},
        ),
    }


def check_sources(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Count the rows that each rule checked and failed, and write the failing rows, by source and rule, to ``folder``."""
    counts = []
    for source, (rows, rules) in cross_checks(spark, data_dir).items():
        columns = SCHEMAS[source].names
        write_version(failing_rows(rows, rules).select(*columns, "rule"), f"{folder}/{source}", partition_by="rule")
        counts.append(rule_counts(rows, rules).select(F.lit(source).alias("source"), "rule", "checked", "failed"))
    return bind_rows(*counts)


def source_cross_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each raw table don't fit the other tables, by rule; the rows themselves go to a new folder."""
    return check_sources(spark, data_dir, new_table_path(spark, "failed_checks"))
