"""Mailing-list member jobs: validated load, quarantine, current state, snapshots, list health.

The member export is dirty: overlapping exports repeat rows, newer versions of a
member restate its status or rating, and a few rows are invalid.  The load
validates every row, sends invalid ones to a quarantine table with the first
rule they break, and normalises email and status.  The current-members table
keeps one row per member: its latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.operators.history import state_history
from kairos.operators.latest import latest_per_key, merge_latest
from kairos.operators.profile import missing_profile
from kairos.session import new_table_path
from kairos.sources.tables import read_table
from kairos.sources.versions import merge_into, write_version

# The statuses a member row may have, after trimming and lower-casing.
STATUSES = ("subscribed", "unsubscribed", "cleaned", "pending")

# Order that picks a member's current version: newest last_changed, then the
# greatest confirm_time, status and rating (NULL lowest).
VERSION_ORDER = ("last_changed", "confirm_time", "status", "member_rating")

# What makes up a member's state, and the order that picks the row that counts for a day with several.
STATE = ("list_id", "status", "member_rating")
DAY_ORDER = ("confirm_time", "status", "member_rating", "list_id")

AS_OF = "2023-06-30"


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw member export, read with its declared schema."""
    return read_table(spark, data_dir, "optin_members")


def normalized_status(c: Column) -> Column:
    return F.lower(F.trim(c))


def normalized_email(c: Column) -> Column:
    return F.lower(F.trim(c))


def rejection_reason() -> Column:
    """The first validation rule a member row breaks, NULL for a valid row."""
    rating = F.col("member_rating")
    email_empty = F.coalesce(F.trim(F.col("email")) == "", F.lit(True))
    status_ok = F.coalesce(normalized_status(F.col("status")).isin(*STATUSES), F.lit(False))
    return (
        F.when(F.col("optin_time").isNull(), F.lit("no_optin"))
        .when(rating.isNotNull() & ((rating < 1) | (rating > 5)), F.lit("bad_rating"))
        .when(email_empty, F.lit("no_email"))
        .when(~status_ok, F.lit("bad_status"))
    )


def valid_members(raw: DataFrame) -> DataFrame:
    """Valid rows with email and status normalised; copies are not yet removed."""
    return raw.where(rejection_reason().isNull()).withColumns(
        {"email": normalized_email(F.col("email")), "status": normalized_status(F.col("status"))}
    )


def load_members(raw: DataFrame) -> DataFrame:
    """The validated member table: one row per distinct valid, normalised row."""
    return valid_members(raw).distinct()


def quarantined_members(raw: DataFrame) -> DataFrame:
    """Rows failing validation, as given, with the first rule they break."""
    tagged = raw.withColumn("reason", rejection_reason())
    return tagged.where(F.col("reason").isNotNull()).select("member_id", "list_id", "email", "status", "reason")


def current_members(valid: DataFrame) -> DataFrame:
    """One row per member_id: its latest valid version."""
    return latest_per_key(valid, ["member_id"], VERSION_ORDER)


def merge_members(current: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert a raw export into a current-members table; idempotent and order-free."""
    return merge_latest(current, valid_members(export), ["member_id"], VERSION_ORDER)


def upsert_members(table: str, export: DataFrame) -> DataFrame:
    """Merge a raw export into the stored current-members table in folder ``table`` and return its new version."""
    return merge_into(table, valid_members(export), current_members)


def snapshot_as_of(valid: DataFrame, as_of: str) -> DataFrame:
    """The current-members table as it stood at the end of day ``as_of``."""
    return current_members(valid.where(F.col("last_changed") <= F.lit(as_of).cast("date")))


def subscriber_counts(current: DataFrame, audiences: DataFrame) -> DataFrame:
    """Members per (list, status) for every audience list and every status, 0 when none."""
    counts = current.groupBy("list_id", "status").agg(F.count(F.lit(1)).alias("members"))
    grid = audiences.select("list_id", F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("status"))
    joined = grid.join(counts, ["list_id", "status"], "left")
    return joined.select("list_id", "status", F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members"))


# ---------------------------------------------------------------------------
# Jobs over a data folder


def member_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, normalised, de-duplicated member rows."""
    return load_members(members(spark, data_dir))


def member_export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows failing validation, with the first rule they break."""
    return quarantined_members(members(spark, data_dir))


def member_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-members table after merging the whole export into a new stored table."""
    return upsert_members(new_table_path(spark, "current_members"), members(spark, data_dir))


def member_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The current-members table as of the end of ``as_of``."""
    return snapshot_as_of(valid_members(members(spark, data_dir)), as_of)


def list_subscriber_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members per audience list and status."""
    valid = valid_members(members(spark, data_dir)).select("member_id", *VERSION_ORDER, "list_id")
    return subscriber_counts(current_members(valid), read_table(spark, data_dir, "audiences"))


def member_export_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share per column of the raw export."""
    return missing_profile(members(spark, data_dir), nan_is_missing=False)


def write_member_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the validated members, the quarantine and the current-members table.

    Each goes to its own new folder under ``out_dir``: ``members``, ``quarantine``
    and ``current``.  Existing folders are never replaced; write a new run to a
    new ``out_dir``, and use :func:`merge_members` to fold a later export into a
    current table.
    """
    raw = members(spark, data_dir)
    load_members(raw).write.mode("errorifexists").parquet(f"{out_dir}/members")
    quarantined_members(raw).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    current_members(valid_members(raw)).write.mode("errorifexists").parquet(f"{out_dir}/current")


def list_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list and calendar month, from the current-members table: new opt-ins, unsubscribes and net change.

    A current member counts as new in the month of its opt-in day and, when its
    status is unsubscribed with an unsubscribe day, as an unsubscribe in that
    day's month.  Each member emits its events through a generator and one
    partial aggregate per (list, month) counts them, so there is no join.
    """
    valid = valid_members(members(spark, data_dir)).select("member_id", *VERSION_ORDER, "list_id", "optin_time", "unsub_time")
    current = current_members(valid)
    joined_event = F.struct(F.trunc("optin_time", "month").alias("month"), F.lit(1).alias("new"), F.lit(0).alias("gone"))
    left_event = F.struct(F.trunc("unsub_time", "month").alias("month"), F.lit(0).alias("new"), F.lit(1).alias("gone"))
    left = (F.col("status") == "unsubscribed") & F.col("unsub_time").isNotNull()
    events = F.when(left, F.array(joined_event, left_event)).otherwise(F.array(joined_event))
    rows = current.select("list_id", F.explode(events).alias("e"))
    monthly = rows.groupBy("list_id", F.col("e.month").alias("month")).agg(
        F.sum("e.new").cast("long").alias("new_optins"), F.sum("e.gone").cast("long").alias("unsubscribes")
    )
    return monthly.withColumn("net_change", F.col("new_optins") - F.col("unsubscribes"))


def member_versions(valid: DataFrame) -> DataFrame:
    """One row per member and day of change: the version that counts."""
    return latest_per_key(valid.select("member_id", "last_changed", *DAY_ORDER), ["member_id", "last_changed"], DAY_ORDER)


def upsert_history(folder: str, export: DataFrame) -> DataFrame:
    """Merge a raw export into the stored history in ``folder`` and return its new version: the states of every member.

    The versions behind the states are stored beside them, so exports may come in any order and more than once.
    """
    versions = merge_into(f"{folder}/versions", member_versions(valid_members(export)), member_versions)
    return write_version(state_history(versions, ["member_id"], "last_changed", STATE), f"{folder}/states")


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's successive states with the days each was valid, after writing them to a new stored table."""
    states = upsert_history(new_table_path(spark, "member_history"), members(spark, data_dir))
    return states.select("member_id", *STATE, "valid_from", "valid_to")


def retention(current: DataFrame, last_month: Column) -> DataFrame:
    """Per list, monthly cohort and further month up to ``last_month``: members, retained and retention.

    ``current`` has one row per member.  Those subscribed, and those unsubscribed on a known day, take part.  Members are first
    counted by the month they left in, so the further months are worked out on a few rows per cohort.
    """
    left = F.col("status") == "unsubscribed"
    number = lambda day: F.year(day) * 12 + F.month(day)
    rows = current.where((F.col("status") == "subscribed") | (left & F.col("unsub_time").isNotNull())).select(
        "list_id",
        F.trunc("optin_time", "month").alias("cohort"),
        F.when(left, number("unsub_time") - number("optin_time")).alias("stayed"),  # NULL: still subscribed
    )
    leavers = rows.groupBy("list_id", "cohort", "stayed").agg(F.count(F.lit(1)).alias("n"))
    cohorts = leavers.groupBy("list_id", "cohort").agg(F.sum("n").alias("members"), F.collect_list(F.struct("stayed", "n")).alias("left"))
    months = number(last_month) - number("cohort")
    grid = cohorts.where(months >= 0).withColumn("months", F.explode(F.sequence(F.lit(0), months)))
    gone = F.filter("left", lambda x: x["stayed"] <= F.col("months"))
    retained = F.col("members") - F.aggregate(gone, F.lit(0).cast("long"), lambda total, x: total + x["n"])
    return grid.select("list_id", "cohort", "months", "members", retained.alias("retained"), (retained / F.col("members")).alias("retention"))


def optin_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each list's monthly opt-in cohort still subscribed after each further month, up to the last full month."""
    order = (*VERSION_ORDER, "unsub_time", "optin_time", "list_id")
    valid = valid_members(members(spark, data_dir)).select("member_id", *order)
    newest = valid.agg(F.add_months(F.trunc(F.max("last_changed"), "month"), -1)).scalar()
    return retention(latest_per_key(valid, ["member_id"], order), newest)


def mailable_addresses(current: DataFrame, audiences: DataFrame) -> DataFrame:
    """``(brand, email, list_id, lists)``: each brand's addresses that may be mailed, from one row per member.

    A list's address may be mailed when a member with it is subscribed, and has confirmed if the list asks for that, and no
    member with it is unsubscribed or cleaned.  ``lists`` counts the brand's lists where that holds; ``list_id`` is the one
    of them with the latest opt-in.  Members are first reduced to one row per list and address.
    """
    subscribed = F.col("status") == "subscribed"
    of_list = current.groupBy("list_id", "email").agg(
        F.bool_or(subscribed).alias("subscribed"),
        F.bool_or(subscribed & F.col("confirm_time").isNotNull()).alias("confirmed"),
        F.bool_or(F.col("status").isin("unsubscribed", "cleaned")).alias("refused"),
        F.max("optin_time").alias("optin_time"),
    )
    consent = F.when(F.col("double_optin"), F.col("confirmed")).otherwise(F.col("subscribed"))
    allowed = of_list.where("subscribed AND NOT refused").join(audiences.select("list_id", "brand", "double_optin"), "list_id").where(consent)
    newest = F.max(F.struct("optin_time", (-F.col("list_id")).alias("least")))  # of equal days the smallest list_id
    found = allowed.groupBy("brand", "email").agg(newest.alias("newest"), F.count(F.lit(1)).alias("lists"))
    return found.select("brand", "email", (-F.col("newest.least")).alias("list_id"), "lists")


def mailing_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's address list for the next mailing, after writing it to a new stored table."""
    order = (*VERSION_ORDER, "unsub_time", "optin_time", "list_id", "email")
    valid = valid_members(members(spark, data_dir)).select("member_id", *order)
    audience = mailable_addresses(latest_per_key(valid, ["member_id"], order), read_table(spark, data_dir, "audiences"))
    return write_version(audience, new_table_path(spark, "mailing_audience"))
