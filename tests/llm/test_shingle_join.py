"""The similarity join against all pairs of made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kairos.llm import shingle_join
from kairos.llm.shingle_join import _bitmap, _folded, _may_link, similar_documents, size_bands
from tests.llm.rows import documents, odd_documents
from tests.llm.test_duplicates import brute_components, families


@pytest.mark.parametrize("shingle,percent", [(5, 80), (2, 60), (3, 95)])
def test_groups_match_all_pairs(spark, shingle, percent, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 4)  # so that tiles are cut into blocks
    rng = random.Random(shingle)
    texts = families(rng, 8, 9) + families(rng, 8, 6, words=20) + ["A b", "a B", "one", None, "", " "]
    passage = " ".join(f"p{i}" for i in range(40))  # many unlinked documents share it
    texts += [passage + " " + " ".join(f"q{rng.randrange(10**6)}" for _ in range(rng.randint(3, 60))) for _ in range(60)]
    label, sizes = brute_components(texts, shingle, percent)
    found = similar_documents(documents(spark, texts).repartition(4), shingle, percent).collect()
    assert len(found) == len(texts) and len(set(label)) < len(texts)
    for r in found:
        assert (r.component_id, r.n_shingles) == (label[r.doc_id], sizes[r.doc_id])


def test_original_meets_its_versions(spark):
    """Versions that are each linked to the original, but not to one another."""
    rng, words = random.Random(9), 240
    texts = []
    for i in range(400):
        text = [f"w{k}" for k in range(words)]
        for at in [rng.randrange(24) + 24 * k for k in rng.sample(range(10), 4)] if i != 150 else []:
            text[at] = f"x{i}"
        texts.append(" ".join(text))
    assert {r.component_id for r in similar_documents(documents(spark, texts), 5, 84).collect()} == {0}


@pytest.mark.parametrize("percent", [50, 80, 85, 99, 100])
def test_linked_sizes_are_in_neighbouring_bands(percent):
    edges = size_bands(percent, 5000)
    small = np.arange(1, 3000)
    band = lambda n: np.searchsorted(edges, n, side="right")
    assert (band(small * 100 // percent) - band(small) <= 1).all()


def test_bitmaps_never_rule_out_a_link():
    rng = np.random.default_rng(6)
    for n in (1, 5, 40, 700):
        for _ in range(50):
            values = np.unique(rng.integers(0, 2**63, 2 * n, dtype=np.uint64))
            a, b = values[: rng.integers(1, len(values) + 1)], values[rng.integers(0, len(values)) :]
            common = len(np.intersect1d(a, b))
            percent = int(100 * common / (len(a) + len(b) - common))
            bits = _folded([_bitmap(a, 256), _bitmap(b, 64)], 1)
            assert _may_link(percent, (len(a), len(b)), (bits[0], bits[1]))


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    found = similar_documents(odd).collect()
    assert len(found) == odd.count() and {r.component_id for r in found if r.doc_id in (3, 4)} == {3}
    assert all(r.component_id == r.doc_id and r.n_shingles == 0 for r in found if r.doc_id < 3)
    assert similar_documents(documents(spark, [])).count() == 0
