"""Byte-pair encoding of texts with a public vocabulary, and decoding.

The vocabulary file (tokenizers JSON) says lower case, Unicode NFC, words split into
letters, single digits and other marks, and a mark on the last symbol of each word.
Merges are taken from a priority queue of merge ranks over a doubly linked list of
symbols.  A merge changes its neighbours, so entries whose symbols have changed
meanwhile are skipped when they come up.  Decoding concatenates vocabulary
strings.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Unicode white space.  ``str.split`` also splits at the four information separators, which are marks here.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Splits lower-cased text into words; the vocabulary file's own pattern.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}]+|[\p{{N}}]|[^{SPACE}\p{{L}}\p{{N}}]+")
_SPACES = re.compile(f"[{SPACE}]+")
_INFORMATION_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = iter(range(256, 512))
    shown = set(plain)
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class _Cache(dict):
    """Encoded chunks of text by chunk; emptied when full, so its memory is bounded."""

    def __init__(self, encode, limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(chunk)
        if len(chunk) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = ids
        return ids


class BpeTokenizer:
    """Encodes texts to ids and decodes ids, as the vocabulary file at ``path`` defines."""

    def __init__(self, path: str, cache: int = 500_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        symbols = byte_symbols()
        self.inner = [self.ids[s] for s in symbols]
        self.last = [self.ids[s + self.end] for s in symbols]
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._cache = _Cache(self._encode_chunk, cache)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the lowest merge rank first, the leftmost of equal ranks first."""
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        n, merges = len(symbols), self.merges
        queue = [(*found, i, symbols[i], symbols[i + 1]) for i in range(n - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
        if not queue:
            return symbols
        heapify(queue)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            _, merged, i, left, right = heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heappush(queue, (*found, i, merged, symbols[k]))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], merged))):
                heappush(queue, (*found, h, symbols[h], merged))
        return [s for s in symbols if s >= 0]

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids, as little-endian 32-bit integers, of text without white space."""
        chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        ids = [i for word in WORDS.findall(chunk) for i in self.merge(word.encode())]
        return np.array(ids, dtype="<u4").tobytes()

    def _encode_plain(self, text: str) -> bytes:
        chunks = _SPACES.split(text) if _INFORMATION_SEPARATORS.search(text) else text.split()
        return b"".join(map(self._cache.__getitem__, chunks))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self._special is None or "<|" not in text:
            return self._encode_plain(text)
        return b"".join(
            np.array([self.special[part]], dtype="<u4").tobytes() if part in self.special else self._encode_plain(part)
            for part in self._special.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, special ones included, with a space between each two."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in a folder of public tokenizers, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256 and, if asked for, token_ids.

    The digests are of the ids as little-endian unsigned 32-bit integers and of the decoded text in UTF-8.  A
    NULL text counts as empty and has no tokens.  Whole texts are encoded; other
    columns of ``docs`` are ignored.  ``vocabulary`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BpeTokenizer(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [tokenizer.encode(t.as_py() or "") for t in part.column("text")]
                columns = [
                    part.column("doc_id"),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(tokenizer.decode(x).encode()).hexdigest() for x in ids], pa.string()),
                ]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * with_ids
    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return source.mapInArrow(encode, schema + ", token_ids array<int>" * with_ids)
