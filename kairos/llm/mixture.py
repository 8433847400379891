"""Mixing the sources of a corpus to target weights.

The words of each source are packed, document after document, into blocks of fixed
length.  For every output shard a multinomial draw says how many slots each source gets; the draws
of a source add up to its quota, so that small sources reach their targets too.
Slot number i of a source takes the block that a pseudorandom permutation of the
source's block numbers gives for i; past the last block the permutation starts
again.  A join on source and block number brings the blocks to their slots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window, WindowSpec

from kairos.llm.tables import stored
from kairos.llm.words import find_words, mix, slices

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block.  Small blocks bring small sources close to their targets.
BLOCK_WORDS = 64
#: Documents whose positions one task lays out, and slots that one row stands for at first.
LAYOUT_ROWS, CHUNK_SLOTS = 4096, 65536


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """One row per source: source, source_no, source_size, target (words it should give).

    ``sizes`` has source and size.  Sources in code point order, NULL last, take the
    weights in turn, again and again.  Together they get ``share`` times all words.  No source
    gets over ``most`` times its own size; what it can't take goes to the others by
    weight.  That is: target = min(most * size, level * weight) with the one level that uses everything.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(cycle, (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * most)
    )
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    full_before = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    levels = totals.withColumn("level", (F.sum("source_size").over(everything) * share - full_before) / weight_left)
    open_ones = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "source_no", "level"))
    return levels.withColumn("shared", F.min(open_ones).over(everything)["level"]).select(
        "source", "source_no", "source_size", F.least("limit", F.coalesce(F.col("shared") * F.col("weight"), "limit")).alias("target")
    )


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. size-1, one for each ``key``, sends ``index``.

    Four Feistel rounds permute the next larger even power of two; numbers that land
    outside are sent on until they land inside.
    """
    half = np.maximum((np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2), np.uint64(1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, size = index.astype(np.uint64), size.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            scrambled = mix(right + (k << np.uint64(34)) + np.uint64(turn << 32))
            left, right = right, left ^ (scrambled & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


@F.pandas_udf(T.LongType())
def _permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


def _before(order: WindowSpec) -> Column:
    """The sum of size over all earlier rows of a window."""
    return F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def pack_blocks(sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The pieces of documents that fill the blocks: source_no, block, doc_id, start and stop (word numbers in the document).

    Documents of a source lie one after another.  Their places come from running sums
    within groups of a few thousand documents and over the groups' totals, so no task has to see a whole source.
    """
    groups = sizes.count() // LAYOUT_ROWS + 1
    numbered = (
        sizes.where("size > 0")
        .join(targets.select("source", "source_no"), sizes["source"].eqNullSafe(targets["source"]))
        .select("source_no", "doc_id", "size", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("part"))
    )
    parts = numbered.groupBy("source_no", "part").agg(F.sum("size").alias("size"))
    parts = parts.select("source_no", "part", _before(Window.partitionBy("source_no").orderBy("part")).alias("base"))
    placed = numbered.join(parts, ["source_no", "part"]).withColumn(
        "at", F.col("base") + _before(Window.partitionBy("source_no", "part").orderBy("doc_id"))
    )
    first, last = F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words)
    return placed.withColumn("block", F.explode(F.sequence(first, last))).select(
        "source_no",
        "block",
        "doc_id",
        F.greatest(F.col("block") * block_words - F.col("at"), F.lit(0)).alias("start"),
        F.least((F.col("block") + 1) * block_words - F.col("at"), F.col("size")).alias("stop"),
    )


def draw_counts(targets: DataFrame, shards: int = 64, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many slots each source has in each output shard: source_no, blocks, shard, first (slot number) and slots.

    A source of n blocks has round(n * target / source_size) slots, and each of them is as likely in any shard.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    quotas = targets.where("source_size > 0").select(
        "source_no", blocks.alias("blocks"), F.round(blocks * F.col("target") / F.col("source_size")).cast("long").alias("quota")
    )

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, n, quota in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.random.default_rng([5, source]).multinomial(quota, np.full(shards, 1 / shards))
                columns = [np.full(shards, source), np.full(shards, n), np.arange(shards), np.cumsum(counts) - counts, counts]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["source_no", "blocks", "shard", "first", "slots"])

    return quotas.mapInArrow(draw, "source_no long, blocks long, shard long, first long, slots long")


def draw_slots(targets: DataFrame, shards: int = 64, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix, shard by shard as drawn: source_no, slot, shard, block."""
    counts = draw_counts(targets, shards, block_words).where("slots > 0")
    chunks = counts.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / CHUNK_SLOTS))))
    start, end = F.col("first") + F.col("chunk") * CHUNK_SLOTS, F.col("first") + F.col("slots")
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = chunks.repartition(tasks, "source_no", "shard", "chunk").withColumn(
        "slot", F.explode(F.sequence(start, F.least(start + CHUNK_SLOTS, end) - 1))
    )
    block = _permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("source_no"))
    return slots.select("source_no", "slot", "shard", block.alias("block"))


def _mixed_pieces(sizes: DataFrame, targets: DataFrame, shards: int) -> DataFrame:
    """The pieces of documents that the mix takes, each with the number of times.

    The slots grow from a few rows, which hides their number from the planner; the hint keeps it from broadcasting them.
    """
    times = draw_slots(targets, shards).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"))
    return pack_blocks(sizes, targets).join(times.hint("merge"), ["source_no", "block"])


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words of the whole text; 0 for a NULL text.

    Rows that repeat a doc_id count once, with the most words.
    """
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return sizes.groupBy("doc_id").agg(F.max(F.struct("size", "source")).alias("most")).select("doc_id", "most.source", "most.size")


def mix_sources(docs: DataFrame, shards: int = 64) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target (of its source), taken (words, repeats counted).

    ``docs`` has doc_id, source and text.  NULL is a source like any other.  Texts that
    are NULL or without words have size 0 and nothing is taken.  No document gives more than twice its size.
    Rows that repeat a doc_id give one row.  Reruns take the same words.
    """
    sizes = stored(document_sizes(docs), "document_sizes")
    targets = stored(source_targets(sizes), "source_targets")
    taken = _mixed_pieces(sizes, targets, shards).groupBy("doc_id").agg(
        F.sum((F.col("stop") - F.col("start")) * F.col("times")).alias("taken")
    )
    of_source = targets.select(F.col("source").alias("source_name"), "source_size", "target")
    return (
        sizes.join(of_source, F.col("source").eqNullSafe(F.col("source_name")))
        .join(taken.hint("merge"), "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, shards: int = 64) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each document's taken words, in their order.

    Rows that repeat a doc_id count as one.  A document of which some words are taken twice gives a second row with those words.  Documents of which
    nothing is taken are absent.  White space within what is taken stays as it was; n_chars, if there is one, is
    the length of the new text.
    """
    sizes = stored(document_sizes(docs), "document_sizes")
    targets = stored(source_targets(sizes), "source_targets")
    pieces = _mixed_pieces(sizes, targets, shards).withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    taken = pieces.groupBy("doc_id", "pass").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("taken"))
    names = docs.columns
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    if not repeated.isEmpty():
        once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        docs = docs.join(repeated, "doc_id", "left_anti").unionByName(once)
    taken = taken.select(F.col("doc_id").alias("__id"), F.col("taken").alias("__taken"))
    joined = docs.join(taken.hint("merge"), F.col("doc_id") == F.col("__id")).select(*names, "__taken")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = find_words(batch.column("text"))
            spans = batch.column("__taken").to_pylist()
            texts = []
            for i, pieces in enumerate(spans):
                first, runs = int(words.first[i]), []
                for p in pieces:
                    if runs and runs[-1][1] == p["start"]:
                        runs[-1][1] = p["stop"]
                    else:
                        runs.append([p["start"], p["stop"]])
                texts.append(" ".join(words.data[words.start[first + a] : words.end[first + b - 1]].tobytes().decode() for a, b in runs))
            columns = {name: batch.column(name) for name in names} | {"text": pa.array(texts, pa.string())}
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([len(t) for t in texts], pa.int64()).cast(columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return joined.mapInArrow(cut, docs.select(*names).schema)
