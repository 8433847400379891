"""Text quality from how well a text compresses with two dictionaries.

One zstandard dictionary is built from good and one from bad labelled text.  A text
like the good ones compresses better with the first.  The difference of the two
compressed sizes over the larger, together with the two compression ratios (junk
that repeats itself is small under either dictionary), goes through a logistic calibration fitted on
labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.llm.tables import held_out, stored, training_sample
from kairos.llm.words import slices

DICTIONARY_BYTES = 112_000
#: Pieces of text that a dictionary is built from, and pieces that are compressed on their own.
SAMPLE_BYTES, PIECE_BYTES = 250, 1000
LEVEL = 3


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary from up to eight pieces of every text, spread evenly from its start to its end."""
    pieces = []
    for t in texts:
        n = min(-(-len(t) // SAMPLE_BYTES), 8)
        starts = [i * (len(t) - SAMPLE_BYTES) // (n - 1) for i in range(n)] if n > 1 else [0] * n
        pieces += [t[i : i + SAMPLE_BYTES] for i in starts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few pieces to choose from: take them as they are
        return b"".join(pieces)[-DICTIONARY_BYTES:]


class _Sizes:
    """Compression features of texts under the two dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.sides = [
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(d) if d else None,
                write_content_size=False,
                write_dict_id=False,
            )
            for d in (good, bad)
        ]

    def __call__(self, text: bytes) -> tuple[float, float, float]:
        pieces = [text[i : i + PIECE_BYTES] for i in range(0, max(len(text), 1), PIECE_BYTES)]
        good, bad = (sum(len(side.compress(p)) for p in pieces) for side in self.sides)
        return (bad - good) / max(good, bad), good / max(len(text), 1), bad / max(len(text), 1)


@dataclass
class QualityModel:
    """Two dictionaries and the calibration: P(good) = 1 / (1 + exp(-(features . weights + bias))).

    An empty text has nothing to compress; its score is the share of good ones among labelled empty texts.
    """

    good: bytes
    bad: bytes
    weights: np.ndarray
    bias: float
    empty: float

    def scores(self, texts: list[bytes], sizes: _Sizes) -> np.ndarray:
        """The score of every text."""
        features = np.array([sizes(t) for t in texts]).reshape(-1, 3)
        score = 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -500, 500)))
        return np.where([len(t) > 0 for t in texts], score, self.empty)


def _calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w)), z.T @ (p - y) + ridge * w)
    return w[:-1] / scale, float(w[-1] - (mean / scale) @ w[:-1])


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = 3000, max_chars: int = 50_000) -> QualityModel:
    """Fit on a bounded sample of labelled documents (see ``training_sample``).

    ``labels`` has doc_id and quality (1 good, 0 bad, NULL unknown).  Half of each class makes its
    dictionary, the other half the calibration.  Without documents of both classes the
    score is the same for every text: the smoothed share of good labels.
    """
    known = labels.select("doc_id", F.col("quality").alias("label")).where("quality is not null").dropDuplicates(["doc_id"])
    lengths = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"))
    known = stored(lengths.join(known, "doc_id"), "quality_labels")
    counts = known.where(~held_out(F.col("doc_id"))).groupBy((F.col("n_chars") == 0).alias("empty"), "label").count().collect()
    good, bad = (sum(r["count"] for r in counts if r["label"] == side) for side in (1, 0))
    prior = (good + 1) / (good + bad + 2)
    empty = {r["label"]: r["count"] for r in counts if r["empty"]}
    empty = (empty.get(1, 0) + prior) / (sum(empty.values()) + 1)
    sample = training_sample(docs, known, per_label, max_chars)
    sides = [[t.encode() for t, q in sample if q == side] for side in (1, 0)]
    if min(map(len, sides)) < 2:
        return QualityModel(b"", b"", np.zeros(3), float(np.log(prior / (1 - prior))), empty)
    dictionaries = [_dictionary(texts[::2]) for texts in sides]
    sizes = _Sizes(*dictionaries)
    x = np.array([sizes(t) for texts in sides for t in texts[1::2]])
    y = np.repeat([1.0, 0.0], [len(texts[1::2]) for texts in sides])
    return QualityModel(*dictionaries, *_calibrate(x, y), empty)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 when score >= threshold).

    The score depends on the whole text alone.  A NULL text counts as empty.  Other
    columns of ``docs`` are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _Sizes(model.good, model.bad)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            scores = model.scores([t or b"" for t in texts], sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "score"],
            )

    source = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    scored = source.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _Sizes(model.good, model.bad)
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(model.scores([t or b"" for t in texts], sizes) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
