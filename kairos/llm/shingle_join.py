"""Similarity join of documents on their word shingles, which finds every link.

All sets put their shingles in one order, rare ones first.  Two similar sets then share one of their first
few, so each set is dealt into a tile for each of these.  A tile also stands for a band of sizes; a
set visits the tile of the next larger band too, since linked sets are never further apart.  Within
tiles, hashed bitmaps bound from above how many shingles two sets have in common, and only pairs that
pass are compared on their sorted shingles.

Equal sets count once.  First every set meets only the head of its tiles, which joins most of a large group.  Then all sets
of a tile meet that are still in different groups; large tiles are cut into blocks for many tasks.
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
from kairos.llm.near_dedup import shingle_sets
from kairos.llm.tables import stored
from kairos.llm.words import mix, slices

#: Counters that order shingles by frequency; shingles of one hash share a counter.  They are sent to all tasks, in
#: 8 bytes each, whatever the size of the corpus.
COUNTERS = 1 << 18
_PARTS = 64
#: Least width of a bitmap for each shingle of its set.  The wider it is, the fewer different shingles share a bit.
BITS_PER_SHINGLE = 8
#: Sets of a tile that meet in one go; larger tiles are cut into blocks of about this size.
BLOCK = 1024


def size_bands(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """First size of every band; sets with ``percent`` % in common are in the same or in neighbouring bands."""
    edges = [1, 2]
    while edges[-1] < largest:
        edges.append(max(edges[-1] + 1, (edges[-1] - 1) * 100 // percent + 1))
    return np.array(edges)


def _count(words_per_shingle: int):
    """How many sets have a shingle of each counter, in parts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in (part for whole in batches for part in slices(whole)):
            found = list(shingle_sets(batch.column("text"), words_per_shingle))
            total += np.bincount((np.concatenate(found) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        if total.any():
            yield _parts(np.arange(_PARTS), total.reshape(_PARTS, -1))

    return count


def _parts(numbers: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array([c.tobytes() for c in counts], pa.binary())], ["part", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each part."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
    if sums:
        yield _parts(np.array(list(sums)), np.array(list(sums.values())))


def shingle_frequencies(docs: DataFrame, words_per_shingle: int) -> np.ndarray:
    """For each counter how many documents have one of its shingles (those with several count as often)."""
    schema, out = "part long, counts binary", np.zeros((_PARTS, COUNTERS // _PARTS), np.int64)
    for row in docs.select("text").mapInArrow(_count(words_per_shingle), schema).repartition("part").mapInArrow(_add, schema).collect():
        out[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return out.ravel()


def _bitmap(shingles: np.ndarray, bits: int) -> bytes:
    marks = np.zeros(bits, np.uint8)
    marks[(mix(shingles) % np.uint64(bits)).astype(np.int64)] = 1
    return np.packbits(marks).tobytes()


def _tiles(n, percent: int):
    """In how many tiles of its own band and of the next larger one a set of ``n`` shingles is, a number or an array of them.

    If it is linked with a set of at most its size, they have at least ``home`` shingles in common, and with
    one of at least its size ``away``; so one common shingle is among the first n - home + 1 of the larger and n - away + 1 of the smaller.
    """
    home, away = -(-percent * n // 100), -(-2 * percent * n // (100 + percent))
    return n - home + 1, n - away + 1


def _sign(words_per_shingle: int, percent: int, frequencies: np.ndarray):
    """Size, digest, bitmap and first shingles of every document's set, as many as it has tiles."""
    order = np.minimum(frequencies, (1 << 24) - 1).astype(np.uint64) << np.uint64(40)
    edges = size_bands(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            sizes, digests, bitmaps, firsts = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words_per_shingle):
                n = len(shingles)
                sizes.append(n)
                if not n:
                    for column in (digests, bitmaps, firsts):
                        column.append(None)
                    continue
                rank = order[(shingles % np.uint64(COUNTERS)).astype(np.int64)] | (shingles >> np.uint64(24))
                band = int(np.searchsorted(edges, n, side="right"))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bitmaps.append(_bitmap(shingles, max(64, 1 << int(BITS_PER_SHINGLE * edges[band] - 1).bit_length())))
                firsts.append(shingles[np.argsort(rank, kind="stable")[: _tiles(n, percent)[0]]].tobytes())
            binaries = [pa.array(values, pa.binary()) for values in (digests, bitmaps, firsts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *binaries],
                ["doc_id", "n_shingles", "digest", "bitmap", "first"],
            )

    return sign


def _deal(percent: int):
    """A row for every tile of a set, telling whether the tile is of the set's own band."""
    edges = size_bands(percent)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1024) for whole in batches for at in range(0, whole.num_rows, 1024)):
            n, ids = batch.column("n_shingles").to_numpy(), batch.column("doc_id").to_numpy()
            shingles = np.frombuffer(b"".join(batch.column("first").to_pylist()), np.uint64)
            homes, visits = _tiles(n, percent)
            row = np.repeat(np.arange(len(n)), homes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(homes) - homes, homes)
            bands = np.searchsorted(edges, n, side="right").astype(np.uint64)
            for own, taken in ((True, slice(None)), (False, np.flatnonzero(place < visits[row]))):
                tiles = mix(shingles[taken] + bands[row[taken]] + np.uint64(not own)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tiles), pa.array(np.full(len(tiles), own)), pa.array(ids[row[taken]])], ["tile", "own", "doc_id"]
                )

    return deal


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of tiles with several sets, each with the tile's head, its first row.

    Rows are sorted by tile, those of its own band first.  A tile with visitors only is left out: they meet in their own.
    """
    tile, head, single = None, None, False  # what the rows before have left open
    for batch in batches:
        if not batch.num_rows:
            continue
        tiles, ids = (batch.column(c).to_numpy() for c in ("tile", "doc_id"))
        own = batch.column("own").to_numpy(zero_copy_only=False)
        new = np.concatenate([[tile is None or tiles[0] != tile], tiles[1:] != tiles[:-1]])
        starts = np.flatnonzero(new)
        heads = np.concatenate([[-1 if head is None else head], ids[starts]])[np.cumsum(new)]
        useful = np.concatenate([[head is not None], own[starts]])[np.cumsum(new)]
        later = np.flatnonzero(~new & useful)
        second = np.flatnonzero(~new & useful & np.concatenate([[single], new[:-1]]))  # here the head turns out not to be alone
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c)) for c in ((tiles[later], tiles[second]), (ids[later], heads[second]), (heads[later], heads[second]))],
            ["tile", "doc_id", "head"],
        )
        tile, head, single = tiles[-1], heads[-1] if useful[-1] else None, bool(new[-1])


def _may_link(percent: int, sizes: tuple, bitmaps: tuple) -> np.ndarray:
    """Whether bitmaps (rows of 64-bit numbers, same width) allow two sets to have ``percent`` % in common.

    Every bit that one bitmap has alone stands for a shingle that its set has alone.
    """
    both = np.bitwise_count(bitmaps[0] & bitmaps[1]).sum(-1, dtype=np.int64)
    alone = [np.bitwise_count(b).sum(-1, dtype=np.int64) - both for b in bitmaps]
    common = np.minimum(sizes[0] - alone[0], sizes[1] - alone[1])
    return (100 + percent) * common >= percent * (sizes[0] + sizes[1])


def _folded(bitmaps: list[bytes], width: int) -> np.ndarray:
    """Bitmaps as rows of ``width`` 64-bit numbers; a bit stands for several of a wider bitmap."""
    out, own = np.empty((len(bitmaps), width), np.uint64), np.array([len(b) // 8 for b in bitmaps])
    for size in np.unique(own):
        rows = np.flatnonzero(own == size)
        wide = np.frombuffer(b"".join([bitmaps[i] for i in rows]), np.uint64).reshape(len(rows), -1, width)
        out[rows] = np.bitwise_or.reduce(wide, axis=1)
    return out


def _screen(percent: int):
    """Keep the pairs that their bitmaps allow."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            one, two = (batch.column(c).to_pylist() for c in ("bitmap_a", "bitmap_b"))
            sizes = [batch.column(c).to_numpy() for c in ("n_a", "n_b")]
            widths = np.array([min(len(a), len(b)) for a, b in zip(one, two, strict=True)])
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                bits = _folded([one[i] for i in rows] + [two[i] for i in rows], width // 8)
                keep[rows] = _may_link(percent, (sizes[0][rows], sizes[1][rows]), (bits[: len(rows)], bits[len(rows) :]))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return screen


def _meet(percent: int):
    """The pairs that their bitmaps allow among sets of different groups in each cell.

    Rows are sorted by cell.  A cell holds one block of a tile, or two whose sets meet those of the other block only.
    """

    def compare(cells: pa.Table, starts: np.ndarray) -> np.ndarray:
        ids, groups, sizes, blocks = (cells.column(c).to_numpy() for c in ("doc_id", "component", "n_shingles", "block"))
        apart = cells.column("low").to_numpy() != cells.column("high").to_numpy()
        bitmaps, lengths = cells.column("bitmap").to_pylist(), np.diff([*starts, len(ids)])
        place = np.arange(len(ids)) - np.repeat(starts, lengths)
        widths = np.repeat(np.minimum.reduceat([len(b) // 8 for b in bitmaps], starts), lengths)
        found = [np.empty((0, 2), np.int64)]
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            bits, live = _folded([bitmaps[i] for i in rows], width), np.arange(len(rows))
            for back in itertools.count(1):  # every row of a cell with the one so many places before it
                live = live[place[rows[live]] >= back]
                if not len(live):
                    break
                i, j = rows[live], rows[live - back]
                meets = (groups[i] != groups[j]) & (~apart[i] | (blocks[i] != blocks[j]))
                x, i, j = live[meets], i[meets], j[meets]
                near = _may_link(percent, (sizes[i], sizes[j]), (bits[x], bits[x - back]))
                found.append(np.column_stack([ids[i[near]], ids[j[near]]]))
        return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rows = pa.Table.from_batches([batch])
                rest = rows if rest is None else pa.concat_tables([rest, rows])
            if rest is None or not rest.num_rows:
                continue
            key = np.column_stack([rest.column(c).to_numpy() for c in ("tile", "low", "high")])
            ends = [*(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1), *([len(key)] if batch is None else [])]
            if ends:
                pairs = compare(rest.slice(0, ends[-1]), np.array([0, *ends[:-1]]))
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
                rest = rest.slice(ends[-1])

    return meet


def _mixed_tiles(tiles: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be linked among all sets of a tile that are in different groups."""
    rows = tiles.select("tile", "doc_id").join(groups, "doc_id", "left")
    rows = stored(rows.withColumn("component", F.coalesce("component", "doc_id")), "tile_groups")
    # similar documents have many tiles with the same members; one of these tiles is enough
    members = [F.bit_xor(F.xxhash64("doc_id", F.lit(seed))).alias(f"members_{seed}") for seed in (1, 2)]
    span = rows.groupBy("tile").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("n"), *members
    )
    mixed = span.where("least < most").groupBy("n", "members_1", "members_2").agg(F.min("tile").alias("tile"))
    mixed = stored(mixed.select("tile", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "mixed_tiles")
    members = rows.join(mixed, "tile").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    members = stored(members, "mixed_members").join(sets.select("doc_id", "n_shingles", "bitmap"), "doc_id")
    cells = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    cell = ["tile", "low", "high"]
    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(_meet(percent), "a long, b long").distinct()


def _compare(words_per_shingle: int, percent: int):
    """Keep the pairs whose texts have 100 * intersection >= percent * union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text_a")):
            keep = []
            for x, y in zip(*(shingle_sets(batch.column(c), words_per_shingle) for c in ("text_a", "text_b")), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return compare


def _links(pairs: DataFrame, docs: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """The pairs that are linked, told from their whole texts."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair_ids")
    texts = stored(docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "pair_texts")
    one, two = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = pairs.repartition(tasks, "a", "b").join(one, "a").join(two, "b")
    return stored(both.mapInArrow(_compare(words_per_shingle, percent), "a long, b long"), "links")


def similar_documents(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Documents are linked when their sets of lower-cased (A-Z) word shingles have at least ``percent`` % of their union in
    common.  A text with fewer words than a shingle is one shingle; NULL and blank texts have none and are
    linked with nothing.  doc_id must be an integer and unique, but for repeated rows.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sign = _sign(words_per_shingle, percent, shingle_frequencies(docs, words_per_shingle))
    schema = "doc_id long, n_shingles long, digest binary, bitmap binary, first binary"
    signed = stored(docs.mapInArrow(sign, schema), "signed_sets")
    least = F.min(F.struct("doc_id", "n_shingles", "bitmap", "first")).alias("least")
    sets = stored(signed.where("digest is not null").groupBy("digest").agg(least).select("digest", "least.*"), "distinct_sets")

    dealt = sets.select("doc_id", "n_shingles", "first").mapInArrow(_deal(percent), "tile long, own boolean, doc_id long")
    dealt = dealt.repartition("tile").sortWithinPartitions("tile", F.desc("own"), "doc_id")
    tiles = stored(dealt.mapInArrow(_gather, "tile long, doc_id long, head long"), "tiles")

    heads = tiles.where("doc_id != head").select(F.least("doc_id", "head").alias("a"), F.greatest("doc_id", "head").alias("b")).distinct()
    one, two = (sets.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("bitmap").alias(f"bitmap_{x}")) for x in "ab")
    near = stored(heads.join(one, "a").join(two, "b").mapInArrow(_screen(percent), "a long, b long"), "near_heads")
    links = _links(near, docs, words_per_shingle, percent)
    groups = connected_components(links).withColumnRenamed("node", "doc_id")

    pairs = _mixed_tiles(tiles, groups, sets, percent)
    more = _links(stored(pairs.join(near, ["a", "b"], "left_anti"), "near_pairs"), docs, words_per_shingle, percent)
    groups = connected_components(links.unionByName(more)).withColumnRenamed("node", "head")

    heads = sets.select("digest", F.col("doc_id").alias("head"))
    found = signed.select("doc_id", "n_shingles", "digest").join(heads, "digest", "left").join(groups, "head", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "head", "doc_id").alias("component_id"))
