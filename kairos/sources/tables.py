"""Table readers.

Every input is Parquet.  ``load_table`` reads any Parquet path with the schema the
files carry; ``read_table`` reads one of the known marketing tables from a data
folder with its declared schema.  Both are lazy scans, so Catalyst prunes columns
and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kairos.sources.schemas import SCHEMAS


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a Parquet table (file or folder) with the schema stored in its files."""
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Read a known table's folder as a file stream with its declared schema.

    Each micro-batch takes at most ``files_per_batch`` new files, so a large
    backlog is processed in bounded steps and progress is checkpointed between them.
    """
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
