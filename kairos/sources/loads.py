"""A stored table that takes loads one after another, and accounts for what each did to it.

The table is kept in partitions.  A load writes a new version that holds only the partitions it
touches, so its cost follows the load and not the table.  A version counts once it is complete, and
its mark names the load: a job that stops on the way starts again with the load it was at, and
a load that is already in the table changes nothing.  Every row remembers the load that it came with
and, in that load's version, whether it was inserted, revised or unchanged.  The account is read from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.operators.latest import latest_per_key
from kairos.sources.versions import complete_versions, version_parts, write_version

CHANGES = ("inserted", "revised", "unchanged")


@dataclass(frozen=True)
class LoadedTable:
    """Where a table lies, what identifies a row, which row of a load wins, what counts as a change, and how it is partitioned.

    ``part`` must follow from the keys and have few values, such as the month of a time.
    """

    folder: str
    keys: Sequence[str]
    order: Sequence[str]
    values: Sequence[str]
    part: Column

    def _schema(self, rows: T.StructType) -> T.StructType:
        return T.StructType([*rows.fields, T.StructField("load", T.LongType()), T.StructField("change", T.StringType())])

    def _stored(self, spark: SparkSession, schema: T.StructType, parts: set[str] | None = None) -> DataFrame:
        """The current rows, of some partitions or of all."""
        current = version_parts(spark, self.folder, "part")
        paths = [path for name, path in sorted(current.items()) if parts is None or name in parts]
        reader = spark.read.schema(self._schema(schema))
        return reader.parquet(*paths) if paths else spark.createDataFrame([], self._schema(schema))

    def merge(self, rows: DataFrame, load: int, touched: set[str] | None = None) -> None:
        """Merge a load; ``load`` is its number, and greater for later ones.  One job at a time may write a table.

        ``touched`` names the load's partitions, if they are known; otherwise they are looked up.
        """
        spark = rows.sparkSession
        if any(version.mark >= load for version in complete_versions(spark, self.folder)):
            return
        part = self.part.cast("string").alias("part")
        if touched is None:
            touched = {r["part"] for r in rows.select(part).distinct().collect()}
        old = self._stored(spark, rows.schema, touched).withColumn("change", F.lit(None).cast("string"))
        new = latest_per_key(rows, self.keys, self.order)
        mine, theirs = (F.struct(*[F.col(f"{side}.{c}") for c in self.values]) for side in ("new", "old"))
        change = F.when(F.col("old.load").isNull(), CHANGES[0]).when(mine.eqNullSafe(theirs), CHANGES[2]).otherwise(CHANGES[1])
        arrived = F.col("new.__new").isNotNull()
        both = new.withColumn("__new", F.lit(True)).alias("new").join(
            old.alias("old"), [F.col(f"new.{k}") == F.col(f"old.{k}") for k in self.keys], "full"
        )
        merged = both.select(
            *[F.when(arrived, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in rows.columns],
            F.when(arrived, F.lit(load)).otherwise(F.col("old.load")).cast("long").alias("load"),
            F.when(arrived, change).alias("change"),
        )
        write_version(merged.withColumn("part", part), self.folder, mark=load, partition_by="part")

    def rows(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The table as it stands."""
        return self._stored(spark, schema).drop("load", "change")

    def changes(self, spark: SparkSession) -> DataFrame:
        """How many rows each load inserted, revised and left unchanged: load and a column for each."""
        schema = "load long, change string"
        paths = [version.path for version in complete_versions(spark, self.folder)]
        marked = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths) if paths else spark.createDataFrame([], schema)
        counts = [F.count_if(F.col("change") == name).alias(name) for name in CHANGES]
        return marked.select("load", "change").where("change IS NOT NULL").groupBy("load").agg(*counts)
