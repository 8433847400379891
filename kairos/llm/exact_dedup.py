"""Exact duplicates of documents, with frequent texts taken out before the shuffle.

Some texts (boilerplate, error pages) may make up a large share of a corpus.  A
frequent-items sketch of bounded size, of the Misra-Gries kind, names the digests
that may be that frequent.  Their groups are counted exactly and the winners, at most as many
as the sketch reports, are broadcast, so these rows are settled where they are
read.  All other digests go through an ordinary aggregation and join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kairos.llm.tables import stored

SEPARATORS = " \t\n\x0b\x0c\r"


def without_spaces(text: Column) -> Column:
    """The text without any space, tab, line feed, vertical tab, form feed or carriage return."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SEPARATORS, text)


def _groups(digests: DataFrame) -> DataFrame:
    """Of each digest its number of rows and the row that stays: the longest text, then the smallest id."""
    return digests.groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct((-F.col("size")).alias("size"), "doc_id")).alias("best")
    )


def exact_duplicates(docs: DataFrame, heavy: int = 1000, tracked: int = 16384) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without white space.  Of equal texts the
    one with the most characters stays, then the smallest doc_id; keep_id names it.
    A NULL text counts as empty, and all empty texts are one group.  Rows that
    repeat a doc_id share its verdict.  ``docs`` needs doc_id and text; other columns are
    ignored.  ``heavy`` bounds the digests that are broadcast and ``tracked`` the
    sketch; neither changes the result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = stored(
        docs.select(
            "doc_id", F.length(text).cast("long").alias("size"), F.unhex(F.sha2(without_spaces(text), 256)).alias("digest")
        ),
        "text_digests",
    )
    frequent = (
        digests.agg(F.expr(f"approx_top_k(hex(digest), {heavy}, {tracked})").alias("top"))
        .select(F.explode("top.item").alias("item"))
        .select(F.unhex("item").alias("digest"))
    )
    winners = _groups(digests.join(F.broadcast(frequent), "digest", "left_semi")).where("group_size > 1")
    marked = digests.join(F.broadcast(winners), "digest", "left")
    rest = marked.where(F.col("best").isNull()).select("digest", "size", "doc_id")
    settled = marked.where(F.col("best").isNotNull()).unionByName(
        rest.join(_groups(rest), "digest"), allowMissingColumns=True
    )
    return settled.select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
