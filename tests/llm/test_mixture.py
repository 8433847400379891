"""Mixing sources: targets, permutations, blocks and the mixed texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kairos.llm.mixture import draw_counts, draw_slots, mix_sources, mixed_documents, permuted, source_targets
from tests.llm.rows import documents, odd_documents


def reshared(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Hand out by weight, stop at the limit, hand the excess out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    for _ in range(200):
        free = [s for s in names if target[s] < most * sizes[s]]
        if left < 1e-9 or not free:
            break
        part = left / sum(weight[s] for s in free)
        left = 0.0
        for s in free:
            target[s] += part * weight[s]
            left += max(0.0, target[s] - most * sizes[s])
            target[s] = min(target[s], most * sizes[s])
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_repeated_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 10, 1000, 50_000]) for s in [None, "a", "Z", "é", "b", "c", "d"]}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    want = reshared(sizes)
    assert {r.source: pytest.approx(r.target, abs=1e-3) for r in found} == want


def test_permutations_are_one_to_one_and_differ_by_key():
    for size in (1, 2, 3, 17, 1000):
        n, index = np.full(size, size), np.arange(size)
        images = [permuted(index, n, np.full(size, key)) for key in (1, 2)]
        assert all(sorted(image) == list(range(size)) for image in images)
    assert (images[0] != images[1]).any() and (images[0] != index).any()


def test_taken_words_follow_targets_and_limits(spark):
    rng = random.Random(5)
    source = [rng.choice(["big"] * 6 + ["b", "c", None]) for _ in range(300)]
    texts = [" ".join("w" for _ in range(rng.randint(0, 900))) for _ in source]
    docs = documents(spark, texts, source=source)
    rows = mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.size == len(texts[r.doc_id].split()) and 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= max(130, 0.02 * target[s]) for s in target)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())


def test_mixed_texts_hold_the_taken_words(spark):
    texts = [" ".join(f"d{i}w{k}" for k in range(40 * i)) for i in range(20)]
    docs = documents(spark, texts, source=["a", "b"] * 10)
    taken = {r.doc_id: r.taken for r in mix_sources(docs).collect()}
    mixed = defaultdict(list)
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    for r in out.collect():
        mixed[r.doc_id].append(r.text.split())
        assert r.n_chars == len(r.text)
    for i, text in enumerate(texts):
        assert sum(map(len, mixed[i])) == taken[i]
        for words in mixed[i]:
            assert words == [w for w in text.split() if w in set(words)]


def test_shards_get_the_sources_as_drawn(spark):
    targets = spark.createDataFrame([("a", 1, 64_000, 128_000.0), ("b", 2, 6_400, 3_200.0), ("c", 3, 0, 0.0)], "source string, source_no int, source_size long, target double")
    counts = {(r.source_no, r.shard): r.slots for r in draw_counts(targets, 8).collect()}
    assert [sum(n for (s, _), n in counts.items() if s == source) for source in (1, 2)] == [2000, 50]
    assert len(counts) == 16 and len({n for (s, _), n in counts.items() if s == 1}) > 4  # drawn, not dealt out evenly
    slots = draw_slots(targets, 8).collect()
    assert Counter((r.source_no, r.shard) for r in slots) == Counter({k: n for k, n in counts.items() if n})
    assert sorted(r.slot for r in slots if r.source_no == 1) == list(range(2000))
    assert set(Counter(r.block for r in slots if r.source_no == 1).values()) == {2}


def test_repeated_rows_and_clashing_columns_give_no_more_than_twice_their_size(spark):
    text = " ".join(f"w{i}" for i in range(200))
    docs = documents(spark, [text, text + " x"], source=["a", "b"]).selectExpr("*", "'clash' AS taken", "1 AS size", "2 AS times")
    docs = docs.unionByName(docs.where("doc_id = 0"))
    taken = {r.doc_id: r.taken for r in mix_sources(docs).collect()}
    mixed = mixed_documents(docs)
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
        assert r["taken"] == "clash"
    assert words == {k: n for k, n in taken.items() if n} and 0 < taken[0] <= 400 and mixed.columns == docs.columns


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == 10
    assert all(r.size == 0 == r.taken for r in rows if r.doc_id < 3)
    assert mixed_documents(docs).columns == docs.columns and mixed_documents(docs).count() > 0
    assert mix_sources(documents(spark, [])).count() == 0 == mixed_documents(documents(spark, [])).count()
