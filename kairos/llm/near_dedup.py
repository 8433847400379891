"""Near-duplicate documents through a forest of sorted MinHash signatures.

A document is the set of its word shingles.  Equal sets are merged first, so any number of
copies counts once.  Each tree of the forest sorts all signatures by its own order of hash
functions.  Neighbours in a tree that share the first ``min_depth`` values are candidates; since
sorting puts the longest common prefixes side by side, a dense region is compared
at greater depth than a sparse one.  Neighbours whose sketches show that too few shingles are
common are left out, and the others are confirmed on their full shingle sets.  A first pass links closest neighbours in a few trees and finds groups.  A second pass
looks further along all trees, only for pairs that are still in different groups.  A last pass
takes whole regions, however large, and compares all their documents that are still in different groups.
It also finds neighbours that the first passes miss because a border between two tasks runs between them.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.llm.components import connected_components
from kairos.llm.tables import bounded_batches, stored
from kairos.llm.words import find_words, hash_windows, hash_words, slices

#: Trees and hash functions per tree.  A pair of similarity 0.8 shares its first 4 values in some tree with probability 0.99997.
TREES, DEPTH, MIN_DEPTH = 20, 12, 4
#: Pass by pass: how many trees are searched, and how many earlier neighbours in each.  A few nearest neighbours tie
#: most of a large group together, so that the second pass has only its loose ends to look at.
PASSES = ((4, 1), (TREES, 32))
#: Rows of a region that are compared in one go with as many others; larger regions are dealt into blocks of about this size.
BLOCK = 2048
_HASHES = 96
#: Bits of a set's parity sketch: each shingle flips one.  Sets of up to about a thousand shingles are told apart well by it.
PARITY_BITS = 512
_FACTORS = np.random.default_rng(20).integers(1, 2**63, _HASHES, dtype=np.uint64) | np.uint64(1)
_ORDERS = np.array([np.random.default_rng([21, t]).permutation(_HASHES)[:DEPTH] for t in range(TREES)])


def shingle_sets(column: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; fewer words than a shingle are one shingle, no words none."""
    words = find_words(column, lower=True)
    hashes = hash_words(words)
    windows = hash_windows(hashes, words_per_shingle)
    for first, stop in zip(words.first[:-1], words.first[1:], strict=True):
        if stop - first >= words_per_shingle:
            yield np.unique(windows[first : stop - words_per_shingle + 1])
        else:
            yield hash_windows(hashes[first:stop], int(stop - first)) if stop > first else hashes[:0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set, as 16 bits."""
    least = np.full(_HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[at : at + 2048, None] * _FACTORS).min(0), out=least)
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(">u2")


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For every bit whether an odd number of shingles falls on it.

    A shingle that only one of two sets has flips one bit, so two sketches never differ in more bits than the sets in shingles.
    """
    return np.packbits((np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1).astype(np.uint8))


def most_apart(percent: int) -> int:
    """How many values of two sketches may differ when the sets have ``percent`` % in common.

    Unequal minima agree in two bits one time in four.  Six standard deviations above the mean leave a
    linked pair a chance of about one in a million to be beyond it.
    """
    differ = 0.75 * (1 - percent / 100)
    return int(np.ceil(_HASHES * differ + 6 * np.sqrt(_HASHES * differ * (1 - differ))))


def _sign(words_per_shingle: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            sizes, digests, signatures, parities = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words_per_shingle):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(_signature(shingles).tobytes() if len(shingles) else None)
                parities.append(_parity(shingles).tobytes() if len(shingles) else None)
            binaries = [pa.array(values, pa.binary()) for values in (digests, signatures, parities)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *binaries],
                ["doc_id", "n_shingles", "digest", "signature", "parity"],
            )

    return sign


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every signature a row in each tree: its values in the tree's order, and a sketch.

    The sketch is the size of the set, its parity sketch and the last two bits of all values.
    """
    for batch in (whole.slice(at, 4096) for whole in batches for at in range(0, whole.num_rows, 4096)):
        signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u2").reshape(-1, _HASHES)
        low = np.unpackbits(signatures.astype(np.uint8)[:, :, None], axis=2)[:, :, 6:]
        low = np.packbits(low.reshape(len(low), -1), axis=1)
        parities = np.frombuffer(b"".join(batch.column("parity").to_pylist()), np.uint8).reshape(len(low), -1)
        sizes = batch.column("n_shingles").to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
        sketches = pa.array([row.tobytes() for row in np.hstack([sizes, parities, low])], pa.binary())
        for tree, order in enumerate(_ORDERS):
            branches = pa.array([row.tobytes() for row in signatures[:, order]], pa.binary())
            trees = pa.array(np.full(len(low), tree, np.int32))
            yield pa.RecordBatch.from_arrays(
                [trees, branches, batch.column("doc_id"), batch.column("component"), sketches],
                ["tree", "branch", "doc_id", "component", "sketch"],
            )


def _neighbours(reach: int, percent: int):
    """Pairs of a sorted run of (tree, branch, doc_id, component, sketch).

    Each row is paired with those of the ``reach`` rows before it that are in the same region and of another component, unless
    the sketches rule out that the sets have ``percent`` % in common.
    """
    low_bits, apart, values = np.uint64(0x5555555555555555), most_apart(percent), 1 + PARITY_BITS // 64

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            branches = np.frombuffer(b"".join(batch.column("branch").to_pylist()), dtype=">u2").reshape(-1, DEPTH)
            key = np.column_stack([batch.column("tree").to_numpy(), branches[:, :MIN_DEPTH]]).astype(np.int64)
            ids = np.column_stack([batch.column(c).to_numpy() for c in ("doc_id", "component")])
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
            seen = 0
            if tail is not None:
                seen = len(tail[0])
                key, ids, sketch = (np.concatenate([old, new]) for old, new in zip(tail, (key, ids, sketch), strict=True))
            found = [ids[:0]]
            for back in range(1, min(reach, len(ids) - 1) + 1):
                row = np.flatnonzero((key[back:] == key[:-back]).all(1) & (ids[back:, 1] != ids[:-back, 1])) + back
                row = row[row >= seen]  # earlier rows have had their turn
                bits = sketch[row] ^ sketch[row - back]
                flipped = np.bitwise_count(bits[:, 1:values]).sum(1, dtype=np.int64)
                sizes = (sketch[row, 0] + sketch[row - back, 0]).astype(np.int64)
                differ = np.bitwise_count((bits[:, values:] | bits[:, values:] >> np.uint64(1)) & low_bits).sum(1)
                row = row[((100 + percent) * flipped <= (100 - percent) * sizes) & (differ <= apart)]
                found.append(np.column_stack([ids[row, 0], ids[row - back, 0]]))
            tail = key[-reach:], ids[-reach:], sketch[-reach:]
            pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return pair_up


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The region of every document in each tree: its first ``MIN_DEPTH`` values there as one number."""
    for batch in (whole.slice(at, 4096) for whole in batches for at in range(0, whole.num_rows, 4096)):
        signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u2").reshape(-1, _HASHES)
        regions = np.ascontiguousarray(signatures[:, _ORDERS[:, :MIN_DEPTH]]).view(">i8").astype(np.int64)
        ids = [np.repeat(batch.column(c).to_numpy(), TREES) for c in ("doc_id", "component")]
        trees = np.tile(np.arange(TREES, dtype=np.int32), batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(values) for values in (trees, regions.ravel(), *ids)], ["tree", "region", "doc_id", "component"]
        )


def _meet(percent: int):
    """All pairs between the two blocks of every cell, or within its only one, that are of different components.

    Rows are sorted by cell.  Pairs are left out when their sketches rule out that the sets have ``percent`` % in common.
    """
    apart = most_apart(percent)

    def sketches(rows: pa.Table) -> tuple[np.ndarray, ...]:
        ids, components, sizes = (rows.column(c).to_numpy() for c in ("doc_id", "component", "n_shingles"))
        parity = np.frombuffer(b"".join(rows.column("parity").to_pylist()), np.uint8).reshape(len(ids), -1)
        parity = np.unpackbits(parity, axis=1).astype(np.float32)
        low = np.frombuffer(b"".join(rows.column("signature").to_pylist()), ">u2").reshape(len(ids), -1) & 3
        low = (low[:, :, None] == np.arange(4)).reshape(len(ids), -1).astype(np.float32)
        return ids, components, (100 + percent) * parity.sum(1, dtype=np.float64) - (100 - percent) * sizes, parity, low

    def compare(cell: pa.Table) -> np.ndarray:
        ids, components, least, parity, low = sketches(cell)
        blocks = cell.column("block").to_numpy()
        one, two = np.flatnonzero(blocks == cell["low"][0].as_py()), np.flatnonzero(blocks == cell["high"][0].as_py())
        found = [np.empty((0, 2), np.int64)]
        for part in (one[at : at + 512] for at in range(0, len(one), 512)):
            # bits that differ are those of both sets less twice the common ones
            near = 2 * (100 + percent) * (parity[part] @ parity[two].T) >= least[part, None] + least[two]
            near &= (components[part, None] != components[two]) & (_HASHES - low[part] @ low[two].T <= apart)
            x, y = np.nonzero(near)
            found.append(np.column_stack([ids[part[x]], ids[two[y]]]))
        return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rows = pa.Table.from_batches([batch])
                rest = rows if rest is None else pa.concat_tables([rest, rows])
            if rest is None or not rest.num_rows:
                continue
            key = np.column_stack([rest.column(c).to_numpy() for c in ("tree", "region", "low", "high")])
            ends = [*(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1), *([len(key)] if batch is None else [])]
            for first, stop in itertools.pairwise([0, *ends]):
                pairs = compare(rest.slice(first, stop - first))
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            rest = rest.slice(ends[-1] if ends else 0)

    return meet


def _in_whole_regions(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of every two documents that share a region in some tree and are of different components.

    A region of up to ``BLOCK`` rows is one cell.  A larger one is dealt into blocks, and every two blocks meet in a cell of their
    own, so that many tasks share the work.  Its largest component has blocks apart, which need not meet each other.
    """
    region = ["tree", "region"]
    leaves = rows.select("doc_id", "component", "signature").mapInArrow(_leaves, "tree int, region long, doc_id long, component long")
    leaves = stored(leaves, "leaves")
    mixed = leaves.groupBy(*region, "component").agg(F.count(F.lit(1)).alias("n")).groupBy(*region)
    mixed = mixed.agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("components"))
    mixed = stored(mixed.where("components > 1"), "mixed_regions")
    is_main, whole = F.col("component") == F.col("main.component"), F.col("n") <= BLOCK
    others, mains = F.ceil((F.col("n") - F.col("main.n")) / BLOCK), F.ceil(F.col("main.n") / BLOCK)
    ticket = F.xxhash64("doc_id")
    block = F.when(whole, 0).when(is_main, others + F.pmod(ticket, mains)).otherwise(F.pmod(ticket, others)).cast("int")
    last = F.when(whole, 0).when(is_main, others - 1).otherwise(others + mains - 1).cast("int")
    members = leaves.join(mixed, region).select(*region, "doc_id", "component", block.alias("block"), last.alias("last"))
    cells = stored(members, "members").join(rows.select("doc_id", "n_shingles", "signature", "parity"), "doc_id")
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), "last"))).drop("last")
    cells = cells.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    cell = [*region, "low", "high"]
    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(_meet(percent), "a long, b long")


def _confirm(words_per_shingle: int, percent: int):
    """Keep the pairs whose texts have 100 * intersection >= percent * union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text_a")):
            keep = []
            sets = [shingle_sets(batch.column(c), words_per_shingle) for c in ("text_a", "text_b")]
            for x, y in zip(*sets, strict=True):
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _along_trees(rows: DataFrame, trees: int, reach: int, percent: int) -> DataFrame:
    """Pairs of different components among the ``reach`` nearest rows of the first ``trees`` trees."""
    order = ["tree", "branch", "doc_id"]
    forest = rows.select("doc_id", "component", "n_shingles", "signature", "parity").mapInArrow(
        _plant, "tree int, branch binary, doc_id long, component long, sketch binary"
    ).where(F.col("tree") < trees)
    pairs = forest.repartitionByRange(*order).sortWithinPartitions(*order)
    return pairs.mapInArrow(_neighbours(reach, percent), "a long, b long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of lower-cased (A-Z) word shingles have at least ``percent`` % of
    their union in common.  component_id is the smallest doc_id that links lead to, and the
    document of that id is the one kept.  A text with fewer words than a shingle is one shingle; NULL and blank
    texts have no shingles and are linked with nothing.  doc_id must be an integer and unique, but for repeated rows.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    signatures = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sign(words_per_shingle), "doc_id long, n_shingles long, digest binary, signature binary, parity binary"
    )
    with bounded_batches(spark):
        signed = stored(signatures, "signatures")
    heads = stored(signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("head")), "equal_sets")
    unique = signed.join(heads, (signed["doc_id"] == heads["head"]) & (signed["digest"] == heads["digest"]), "left_semi")
    unique = unique.dropDuplicates(["doc_id", "digest"]).select("doc_id", "n_shingles", "signature", "parity")
    rows = unique.withColumn("component", F.col("doc_id"))
    links, tried = None, None
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for trees, reach in (*PASSES, (TREES, None)):
        pairs = _along_trees(rows, trees, reach, percent) if reach else _in_whole_regions(rows, percent)
        pairs = pairs.distinct()
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "candidates")
        # written first, so that its size is known when the join is planned: a small one spares the shuffle of all texts
        near = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate_ids")
        texts = stored(docs.select("doc_id", "text").join(near, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate_texts")
        both = (
            pairs.repartition(tasks, "a", "b")  # few bytes, but much work for each pair, and one document can be in most of them
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        )
        with bounded_batches(spark):
            confirmed = stored(both.mapInArrow(_confirm(words_per_shingle, percent), "a long, b long"), "links")
        links = confirmed if links is None else links.unionByName(confirmed)
        components = connected_components(links)
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = components.select(F.col("node").alias("doc_id"), F.col("component").alias("found"))
        rows = unique.join(found, "doc_id", "left").withColumn("component", F.coalesce("found", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(heads, "digest", "left")
        .join(components.withColumnRenamed("node", "head"), "head", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "head", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
