"""Intermediate tables and bounded training samples shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.session import new_table_path

#: Bytes of rows that a Python worker gets at once where rows carry long texts.
BATCH_BYTES = 1 << 22


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's shared checkpoint folder and read it back.

    What follows then starts from files that every executor can read, so a lost
    executor costs only its own tasks and nothing upstream runs twice.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bounded_batches(spark: SparkSession, size: int = BATCH_BYTES) -> Iterator[None]:
    """Within this block, Spark hands rows to Python workers in batches of about ``size`` bytes.

    By default it counts rows only, and then thousands of texts are in memory several times over, in the executor
    and in its workers.  The session's own setting comes back afterwards.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from training: crc32 of its id as text is divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> list[tuple[str, object]]:
    """About ``per_label`` (text, label) pairs of every label, brought to the driver.

    ``docs`` has doc_id and text, ``labels`` has doc_id, label and n_chars, the length of the text.  Rows are chosen by a
    hash of doc_id, so reruns choose the same ones.  Held-out documents, NULL labels, texts without
    content and texts of over ``max_chars`` characters are left out.  The result is
    bounded by labels * per_label * max_chars, whatever the size of the table.  The choice needs no texts; only
    those of the chosen documents, whose ids are as bounded, are fetched then.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("label").isNotNull() & F.col("n_chars").between(1, max_chars))
    sizes = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if not sizes:
        return []
    ticket = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, per_label / n)])
    chosen = {r["doc_id"]: r["label"] for r in usable.where(ticket < share[F.col("label")]).select("doc_id", "label").collect()}
    ids = docs.sparkSession.createDataFrame([(i,) for i in chosen], docs.select("doc_id").schema)
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").where(F.length("text").between(1, max_chars))
    return [(r["text"], chosen[r["doc_id"]]) for r in sorted(texts.collect(), key=lambda r: (r["doc_id"], r["text"]))]
