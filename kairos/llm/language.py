"""Language identification with segmentation-marginalised unigrams.

A fixed public vocabulary gives the pieces, all single bytes among them.  For each
language the pieces have probabilities.  A word can be cut into pieces in many
ways; its probability is the sum over all of them, which a forward pass over its bytes
computes.  A text is scored by its words' log probabilities under every language.
Expectation-maximisation over the segmentations of training words fits the
piece probabilities.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.llm.tables import held_out, stored, training_sample
from kairos.llm.words import SEPARATORS, Words, find_words, hash_words, slices

#: Pieces are at most eight bytes, so that one is a 64-bit number.
MAX_PIECE = 8
#: A longer word is scored in stretches of this many bytes.
STRETCH = 24
UNKNOWN = "und"
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def vocabulary_pieces(path: str) -> list[np.ndarray]:
    """Pieces of a rank file (base64 piece and rank on each line) by length in bytes, as sorted numbers.

    Pieces are lower-cased (A-Z) and without white space.
    """
    with open(path, "rb") as lines:
        found = {base64.b64decode(line.split()[0]).translate(None, SEPARATORS).lower() for line in lines if line.strip()}
    found |= {bytes([b]) for b in range(256)}
    return [
        np.array(sorted(int.from_bytes(p, "little") for p in found if len(p) == n), dtype=np.uint64)
        for n in range(1, MAX_PIECE + 1)
    ]


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in a folder of public tokenizers, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _stretches(words: Words) -> tuple[Words, np.ndarray]:
    """Words cut into stretches, and the text number of each."""
    parts = (words.end - words.start + STRETCH - 1) // STRETCH
    text = np.repeat(words.text_of, parts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(words.start, parts) + nth * STRETCH
    return Words(words.data, start, np.minimum(start + STRETCH, np.repeat(words.end, parts)), words.first), text


class _Lattice:
    """All pieces at all places of distinct stretches, longest stretch first."""

    def __init__(self, words: Words, pick: np.ndarray, pieces: list[np.ndarray]):
        start, length = words.start[pick], (words.end - words.start)[pick]
        self.order = np.argsort(-length, kind="stable")
        start, self.length = start[self.order], length[self.order]
        padded = np.concatenate([words.data, np.zeros(MAX_PIECE, np.uint8)])
        eights = np.lib.stride_tricks.as_strided(padded, (len(words.data) + 1, MAX_PIECE), (1, 1))
        base = np.cumsum([0] + [len(p) for p in pieces])
        self.missing, self.edges = int(base[-1]), []
        longest = int(self.length[0]) if len(pick) else 0
        #: reach[i]: how many stretches have at least i bytes
        self.reach = np.searchsorted(-self.length, -np.arange(longest + 1), side="right")
        for i in range(longest):
            bytes_here = np.ascontiguousarray(eights[start[: self.reach[i + 1]] + i]).view(np.uint64).reshape(-1)
            for n in range(1, min(MAX_PIECE, longest - i) + 1):
                key, known = bytes_here[: self.reach[i + n]] & _MASKS[n], pieces[n - 1]
                at = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
                hit = np.flatnonzero(known[at] == key) if len(known) else np.zeros(0, np.int64)
                if len(hit):
                    self.edges.append((i, n, hit, base[n - 1] + at[hit]))

    def forward(self, p: np.ndarray) -> np.ndarray:
        """alpha[i]: the probability of the first i bytes, for each stretch and language; ``p`` is pieces by languages."""
        alpha = np.zeros((len(self.reach), len(self.length), p.shape[1]))
        alpha[0] = 1.0
        for i, n, hit, piece in self.edges:
            alpha[i + n, hit] += alpha[i, hit] * p[piece]
        return alpha

    def log_probability(self, p: np.ndarray) -> np.ndarray:
        """Log probability of each stretch in its original order, by language."""
        out = np.empty((len(self.length), p.shape[1]))
        if len(out):
            out[self.order] = np.log(self.forward(p)[self.length, np.arange(len(self.length))])
        return out

    def expected_counts(self, p: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations; ``times`` is how often each stretch occurs, by language."""
        alpha, beta = self.forward(p), np.zeros((len(self.reach), len(self.length), p.shape[1]))
        rows = np.arange(len(self.length))
        beta[self.length, rows] = times[self.order] / alpha[self.length, rows]
        out = np.zeros_like(p)
        for i, n, hit, piece in reversed(self.edges):
            behind = beta[i + n, hit] * p[piece]
            for k in range(p.shape[1]):
                out[:, k] += np.bincount(piece, alpha[i, hit, k] * behind[:, k], minlength=len(p))
            beta[i, hit] += behind
        return out


@dataclass
class LanguageModel:
    """Languages, vocabulary pieces by length, and piece probabilities by language."""

    languages: list[str]
    pieces: list[np.ndarray]
    probability: np.ndarray

    def text_scores(self, column: pa.Array) -> np.ndarray:
        """Log probability of every text under every language."""
        words, text = _stretches(find_words(column, lower=True))
        _, pick, same = np.unique(hash_words(words), return_index=True, return_inverse=True)
        scores = _Lattice(words, pick, self.pieces).log_probability(self.probability)
        return np.column_stack([np.bincount(text, scores[same, k], minlength=len(column)) for k in range(len(self.languages))])


def train_languages(
    docs: DataFrame, vocabulary: str, per_language: int = 400, max_chars: int = 50_000, rounds: int = 4, smoothing: float = 0.01
) -> LanguageModel:
    """Fit piece probabilities on about ``per_language`` documents of every value of lang (see ``training_sample``).

    ``smoothing`` is added to every piece's expected count, so unseen pieces keep some probability.
    """
    labels = stored(docs.select("doc_id", F.col("lang").alias("label"), F.length("text").alias("n_chars")), "languages")
    sample = training_sample(docs, labels, per_language, max_chars)
    languages = sorted({lang for _, lang in sample})
    pieces = vocabulary_pieces(vocabulary)
    p = np.full((sum(map(len, pieces)), len(languages)), 1e-4)
    if languages:
        words, text = _stretches(find_words(pa.array([t for t, _ in sample], pa.large_string()), lower=True))
        spoken = np.array([languages.index(lang) for _, lang in sample])[text]
        _, pick, same = np.unique(hash_words(words), return_index=True, return_inverse=True)
        times = np.column_stack([np.bincount(same[spoken == k], minlength=len(pick)) for k in range(len(languages))]).astype(float)
        lattice = _Lattice(words, pick, pieces)
        for _ in range(rounds):
            counts = lattice.expected_counts(p, times) + smoothing
            p = counts / counts.sum(0)
    return LanguageModel(languages, pieces, p)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score, the prediction's share of probability (0 to 1).

    The whole text alone decides.  A NULL text or one without any letter is ``und`` with
    score 0, as is every text when the model has learned no language.  Other columns of ``docs`` are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in (part for whole in batches for part in slices(whole)):
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if model.languages:
                logs = model.text_scores(batch.column("text"))
                share = np.exp(logs - logs.max(1, keepdims=True))
                lettered = np.asarray(batch.column("lettered").fill_null(False).to_numpy(zero_copy_only=False), dtype=bool)
                best = np.where(lettered, share.argmax(1), best)
                score = np.where(lettered, share.max(1) / share.sum(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    source = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text", F.col("text").rlike(r"\p{L}").alias("lettered"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(identify, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
