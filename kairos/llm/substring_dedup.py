"""Removal of passages that an earlier document already has.

Word windows that occur in one document alone can't be part of a longer repeat, so
the search goes level by level: windows of half the wanted length come first, and only where they
repeat are they extended to (at most) twice that length.  At the first level a full window is
stood for by the smallest hash among its half-length windows.  Equal full windows have the
same smallest half, so this loses nothing and leaves about a quarter of the rows.

Repeats are found in one sort by hash and document.  The sort spreads a passage that very many
documents share over several tasks; what a task can't know, whether its first row
goes on a run of the task before, is settled afterwards from one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.llm.tables import stored
from kairos.llm.words import Words, find_words, hash_windows, hash_words, slices

#: Of rows from a sorted run: a repeat for certain, the run's first row, its last row.
REPEAT, FIRST, LAST = 0, 1, 2


class _Windows:
    """Full windows of several texts: their places, the smallest half-length hash in each, and their own hashes."""

    def __init__(self, column: pa.Array, length: int):
        self.words: Words = find_words(column)
        self.length, half = length, (length + 1) // 2
        self.hashes = hash_words(self.words)
        halves = hash_windows(self.hashes, half)
        count = max(len(self.hashes) - length + 1, 0)
        self.least = halves[:count].copy()
        for k in range(1, length - half + 1):
            np.minimum(self.least, halves[k : k + count], out=self.least)

    def of(self, text: int) -> slice:
        """The windows that lie wholly in one text."""
        first, stop = int(self.words.first[text]), int(self.words.first[text + 1])
        return slice(first, max(first, stop - self.length + 1))

    def full(self) -> np.ndarray:
        return hash_windows(self.hashes, self.length)


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _half_windows(length: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = _Windows(batch.column("text"), length)
            ids = batch.column("doc_id").to_numpy()
            inside = np.zeros(len(found.least), dtype=bool)
            for i in range(batch.num_rows):
                inside[found.of(i)] = True
            least, owner = found.least[inside], ids[found.words.text_of[: len(inside)][inside]]
            new = np.ones(len(least), dtype=bool)
            new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(_signed(least[new])), pa.array(owner[new])], ["h", "doc_id"])

    return emit


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column("h").to_numpy(), batch.column("doc_id").to_numpy()])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted run whose hash another row has too; the run's first and last hash count as shared."""
    held, edge = np.zeros((0, 2), np.int64), True
    for batch in batches:
        if batch.num_rows:
            rows = np.concatenate([held, _columns(batch)])
            same = np.concatenate([[edge], rows[1:, 0] == rows[:-1, 0]])
            held, edge = rows[-1:], bool(same[-1])
            keep = rows[:-1][same[:-1] | same[1:]]
            yield pa.RecordBatch.from_arrays([pa.array(keep[:, 0]), pa.array(keep[:, 1])], ["h", "doc_id"])
    yield pa.RecordBatch.from_arrays([pa.array(held[:, 0]), pa.array(held[:, 1])], ["h", "doc_id"])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted run whose hash a smaller document has too, and the run's first and last row."""
    group, row = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = _columns(batch)
        start = np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])
        opening = np.maximum.accumulate(np.where(start, np.arange(len(rows)), 0))
        least = rows[opening, 1]
        if group is not None and rows[0, 0] == group[0]:
            least[opening == 0] = group[1]
        out = [(rows[least < rows[:, 1]], REPEAT)]
        if group is None:
            out.append((rows[:1], FIRST))
        group, row = (rows[-1, 0], least[-1]), rows[-1:]
        yield from _tagged(out)
    if row is not None:
        yield from _tagged([(row, LAST)])


def _tagged(parts: list[tuple[np.ndarray, int]]) -> Iterator[pa.RecordBatch]:
    for rows, kind in parts:
        kinds = pa.array(np.full(len(rows), kind, np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1]), kinds], ["h", "doc_id", "kind"])


def _sorted(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("h", "doc_id").sortWithinPartitions("h", "doc_id")


def repeated_windows(windows: DataFrame) -> DataFrame:
    """Of the rows (h, doc_id) those whose h a smaller doc_id has as well."""
    found = stored(_sorted(windows).mapInArrow(_later, "h long, doc_id long, kind int"), "repeated_windows")
    last = found.where(f"kind = {LAST}").select("h", F.col("doc_id").alias("earlier"))
    first = found.where(f"kind = {FIRST}").join(last, "h").where("earlier < doc_id").select("h", "doc_id").distinct()
    return found.where(f"kind = {REPEAT}").select("h", "doc_id").unionByName(first)


def _sha256(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def _candidates(found: _Windows, text: int, halves: np.ndarray) -> np.ndarray:
    """Numbers of a text's windows whose smallest half repeats."""
    own = found.of(text)
    return own.start + np.flatnonzero(np.isin(found.least[own], halves))


def _settle(length: int, with_text: bool):
    """Finish the documents without a candidate window; the others keep their text for the next level."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            halves = batch.column("halves")
            open_rows = np.flatnonzero(np.asarray(halves.is_valid()))
            waiting = set()
            if len(open_rows):
                found = _Windows(batch.column("text").take(pa.array(open_rows)), length)
                waiting = {
                    int(row)
                    for i, row in enumerate(open_rows)
                    if len(_candidates(found, i, halves[int(row)].values.to_numpy().view(np.uint64)))
                }
            words = [(t or b"").split() for t in texts]
            joined = [None if i in waiting else b" ".join(w) for i, w in enumerate(words)]
            columns = [
                batch.column("doc_id"),
                pa.array([len(w) for w in words], pa.int64()),
                pa.array([None if t is None else _sha256(t) for t in joined], pa.string()),
                pa.array([t.decode() if t is not None and with_text else None for t in joined], pa.string()),
                pa.array([texts[i] if i in waiting else None for i in range(len(texts))], pa.binary()).cast(pa.string()),
                pa.array([halves[i].values if i in waiting else None for i in range(len(texts))], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "kept_sha256", "kept_text", "text", "halves"])

    return settle


def _full_windows(length: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = _Windows(batch.column("text"), length)
            full, ids = found.full(), batch.column("doc_id").to_numpy()
            for i, halves in enumerate(batch.column("halves")):
                own = np.unique(full[_candidates(found, i, halves.values.to_numpy().view(np.uint64))])
                yield pa.RecordBatch.from_arrays([pa.array(_signed(own)), pa.array(np.full(len(own), ids[i]))], ["h", "doc_id"])

    return emit


def _remove(length: int, with_text: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = _Windows(batch.column("text"), length)
            full, texts, removed = found.full(), [], []
            for i, (text, repeats) in enumerate(zip(batch.column("text").cast(pa.binary()), batch.column("repeats"), strict=True)):
                words = text.as_py().split()
                own = found.of(i)
                change = np.zeros(len(words) + 1, np.int64)
                if repeats.is_valid:
                    starts = np.flatnonzero(np.isin(full[own], repeats.values.to_numpy().view(np.uint64)))
                    change[starts] += 1
                    np.subtract.at(change, starts + length, 1)
                kept = np.cumsum(change)[:-1] == 0
                texts.append(b" ".join(w for w, k in zip(words, kept.tolist(), strict=True) if k))
                removed.append(len(words) - int(kept.sum()))
            columns = [
                batch.column("doc_id"),
                batch.column("n_words"),
                pa.array(removed, pa.int64()),
                pa.array([_sha256(t) for t in texts], pa.string()),
                pa.array([t.decode() if with_text else None for t in texts], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return remove


def remove_repeats(docs: DataFrame, length: int = 13, with_text: bool = False) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and, if asked for, kept_text.

    Removes each word covered by a window of ``length`` words whose word sequence also starts in a
    document with a smaller doc_id.  Windows are judged on the texts as they come, not on
    what is left of them.  kept_text joins the other words by single spaces.  A NULL text has no words, and texts
    shorter than a window lose nothing.  doc_id must be a unique integer, but for repeated rows, which fare alike.  Other columns are
    ignored.
    """
    if length < 2:
        raise ValueError("a window needs two words or more")
    source = docs.select(F.col("doc_id").cast("long"), "text")
    halves = _sorted(source.where("text is not null").mapInArrow(_half_windows(length), "h long, doc_id long"))
    shared = halves.mapInArrow(_shared, "h long, doc_id long").groupBy("doc_id").agg(F.collect_set("h").alias("halves"))
    settled = stored(
        source.join(shared, "doc_id", "left")
        .select("doc_id", "text", "halves")
        .mapInArrow(
            _settle(length, with_text),
            "doc_id long, n_words long, kept_sha256 string, kept_text string, text string, halves array<long>",
        ),
        "first_level",
    )
    open_texts = settled.where("text is not null")
    windows = open_texts.select("doc_id", "text", "halves").mapInArrow(_full_windows(length), "h long, doc_id long")
    repeats = repeated_windows(windows).groupBy("doc_id").agg(F.collect_set("h").alias("repeats"))
    cleaned = open_texts.select("doc_id", "n_words", "text").join(repeats, "doc_id", "left").mapInArrow(
        _remove(length, with_text), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
    whole = settled.where("text is null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256", "kept_text")
    out = whole.unionByName(cleaned)
    return out if with_text else out.drop("kept_text")
