"""Streaming jobs: exports read as file streams, current-state tables kept up to date.

Every answer here rests on a greatest version or a distinct set.  Both can be taken
in parts, so the streams need no state: each micro-batch is reduced on its own
and appended to a log, and the log is reduced again when it is read.  After a number of batches the
log is compacted into one table, and reading starts from there.

Restarts: the checkpoint records which files were processed.  A batch that runs
again after a failure appends the same rows again, which the reduction
removes, so a stop and restart at any point gives the same final table.

Checkpoint and log live under the session's shared checkpoint folder, at a path fixed
by the job's name and the source, so running a job again resumes it, also in another session.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.operators.latest import latest_per_key
from kairos.plans.members import VERSION_ORDER, current_members, valid_members
from kairos.plans.traffic import HOUR_ORDER, daily_traffic, hour_rows
from kairos.session import checkpoint_root
from kairos.sources.schemas import SCHEMAS
from kairos.sources.tables import table_path
from kairos.sources.versions import current_version, write_version

FILES_PER_BATCH = 1000
#: Batches in the log before it is compacted.
COMPACT_AFTER = 50
#: Layout of the log; a change that makes old logs unreadable raises it, so that jobs start afresh.
LAYOUT = 3


def _file_system(spark: SparkSession, path: str):
    """A path as the cluster's file system knows it, and that file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p), fs


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of a job's checkpoint and log for one source."""
    tag = hashlib.sha1(_file_system(spark, source)[0].toString().encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "streams", job, f"v{LAYOUT}", tag)


def _is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def export_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A table of ``data_dir`` read as a stream: a folder of files, or one file."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def _last_batch(spark: SparkSession, log_dir: str) -> int:
    """The greatest batch in a log, which is partitioned by batch_id; -1 when it has none."""
    p, fs = _file_system(spark, log_dir)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return max((int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id=")), default=-1)


def maintain(
    rows: DataFrame, folder: str, reduce: Callable[[DataFrame], DataFrame], compact_after: int = COMPACT_AFTER
) -> DataFrame:
    """Run a stream over everything available and return the reduction of all rows it ever had.

    ``reduce`` keeps the columns and must give the same result whether it is applied to all rows at once
    or first to parts of them, in any order and more than once.
    """
    spark, log_dir, compacted = rows.sparkSession, os.path.join(folder, "log"), os.path.join(folder, "compacted")

    def append(batch: DataFrame, batch_id: int) -> None:
        reduced = reduce(batch).select(*rows.columns, F.lit(batch_id).cast("long").alias("batch_id"))
        reduced.write.mode("append").partitionBy("batch_id").parquet(log_dir)

    (
        rows.writeStream.foreachBatch(append)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    if not _is_dir(spark, log_dir):
        return reduce(spark.createDataFrame([], rows.schema))
    log = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(log_dir)
    base = current_version(spark, compacted)
    if base:
        log = log.where(F.col("batch_id") > base.mark)
    table = log.select(*rows.columns)
    if base:
        table = table.unionByName(spark.read.schema(rows.schema).parquet(base.path))
    # taken from the log itself: a run without new files reports the number that the next batch will have
    last = _last_batch(spark, log_dir)
    if last - (base.mark if base else -1) >= compact_after:
        return write_version(reduce(table).select(*rows.columns), compacted, mark=last)
    return reduce(table)


def member_current_stream(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The current-members table maintained from the member export read as a stream.

    The log holds each batch's latest version of its members.
    """
    rows = valid_members(export_stream(spark, data_dir, "optin_members", files_per_batch))
    current = maintain(rows, stream_folder(spark, "member_current", data_dir), current_members)
    return current.select(*rows.columns)


def optins_daily_stream(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Daily distinct opt-ins per list maintained from the member export read as a stream.

    The log holds each batch's distinct (list, day, member) triples.
    """
    raw = export_stream(spark, data_dir, "optin_members", files_per_batch).where(F.col("optin_time").isNotNull())
    rows = raw.select("list_id", "optin_time", "member_id")
    seen = maintain(rows, stream_folder(spark, "optins_daily", data_dir), DataFrame.distinct)
    return seen.groupBy("list_id", "optin_time").agg(F.count("member_id").alias("optins"))


def traffic_daily_stream(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Daily traffic sums per site maintained from the hourly export read as a stream.

    The log holds each batch's winning extract of every hour, so a late re-extract revises its day.
    """
    rows = hour_rows(export_stream(spark, data_dir, "web_hours", files_per_batch))
    kept = maintain(
        rows,
        stream_folder(spark, "traffic_daily", data_dir),
        lambda hours: latest_per_key(hours, ["property_id", "hour"], HOUR_ORDER),
    )
    return daily_traffic(kept)
