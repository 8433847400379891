"""Encoding and decoding against the tokenizers library with the same vocabulary file."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kairos.llm.bpe import BpeTokenizer, encode_documents, vocabulary_path
from tests.llm.rows import documents, odd_documents

TEXTS = [
    "",
    "Hello, world! It's 2024 - they'll SEE.",
    "ΟΔΥΣΣΕΥΣ Σ İstanbul ǅ é ﬁ 漢字かな 🙂🙂 ‍ ﻿",
    "tabs\tand\x0bother\x1cseparators\x1f  \x85end",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|nothing|> <|",
    "x" * 5000,
    "1234 ½ ²³ !!!??? ...'s 's'S 're",
]


@pytest.fixture(scope="module")
def pair():
    return BpeTokenizer(vocabulary_path()), Tokenizer.from_file(vocabulary_path())


def same(pair, text):
    own, library = pair
    ids = own.encode(text)
    want = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == want
    assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("text", TEXTS)
def test_same_ids_and_decoded_text(pair, text):
    same(pair, text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abcdeTHEING 'sré́\n1!<|>ß漢Σ"), max_size=60))
def test_same_on_generated_texts(pair, text):
    same(pair, text)


def test_small_cache_gives_the_same_ids(pair):
    small = BpeTokenizer(vocabulary_path(), cache=2)
    text = "one two three two one four one"
    assert small.encode(text) == pair[0].encode(text) and len(small._cache) <= 2


def test_documents(spark, pair):
    docs = odd_documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = encode_documents(docs, vocabulary_path(), with_ids=True).collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = pair[1].encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == want and r.n_tokens == len(want)
        assert r.ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(pair[1].decode(want, skip_special_tokens=False).encode()).hexdigest()
    assert encode_documents(documents(spark, []), vocabulary_path()).count() == 0
