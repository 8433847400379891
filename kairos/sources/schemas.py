"""Declared schemas of the marketing-analytics input tables.

Reading with a declared schema (instead of trusting whatever a file says) makes
a schema drift in an upstream export fail at the scan instead of deep inside a
job, and lets Spark skip schema inference on very wide file listings.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUDIENCES = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("created_on", T.DateType()),
        T.StructField("double_optin", T.BooleanType()),
    ]
)

PROPERTIES = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("list_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

OPTIN_MEMBERS = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("list_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("member_rating", T.IntegerType()),
        T.StructField("optin_time", T.DateType()),
        T.StructField("confirm_time", T.DateType()),
        T.StructField("last_changed", T.DateType()),
        T.StructField("unsub_time", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("cc", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

WEB_HOURS = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("dateHour", T.StringType()),
        T.StructField("pageViews", T.LongType()),
        T.StructField("organicSearches", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

WEEKLY_REVENUE = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("purchased_at", T.DateType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CLOSURE_DAYS = T.StructType(
    [
        T.StructField("calendar", T.StringType()),
        T.StructField("closure_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "audiences": AUDIENCES,
    "properties": PROPERTIES,
    "optin_members": OPTIN_MEMBERS,
    "web_hours": WEB_HOURS,
    "weekly_revenue": WEEKLY_REVENUE,
    "closure_days": CLOSURE_DAYS,
}
