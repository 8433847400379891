"""Near duplicates, components and repeated passages against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from kairos.llm import near_dedup
from kairos.llm.components import connected_components
from kairos.llm.near_dedup import _parity, near_duplicates
from kairos.llm.substring_dedup import remove_repeats
from tests.llm.rows import documents, odd_documents


def families(rng, groups, size, words=120):
    """Texts in groups that differ from their first text in a few words, with exact copies among them."""
    texts = []
    for _ in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(words)]
        for _ in range(size):
            text = list(base)
            for _ in range(rng.randrange(7)):
                text[rng.randrange(words)] = f"x{rng.randrange(5000)}"
            texts.append(" ".join(text))
    rng.shuffle(texts)
    return texts


def brute_components(texts, shingle, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label, [len(s) for s in sets]


@pytest.mark.parametrize("shingle,percent", [(3, 85), (5, 80)])
def test_groups_match_all_pairs(spark, shingle, percent):
    texts = families(random.Random(shingle), 12, 9) + ["A b", "a B", "one", None, "", " "]
    label, sizes = brute_components(texts, shingle, percent)
    for r in near_duplicates(documents(spark, texts), shingle, percent).collect():
        assert (r.component_id, r.n_shingles, r.kept) == (label[r.doc_id], sizes[r.doc_id], label[r.doc_id] == r.doc_id)


def test_long_texts_reach_workers_in_small_batches(spark, monkeypatch):
    """Near copies of about 100 kB each: their pairs would fill tens of megabytes at once."""
    base = [f"word{i}" for i in range(11_000)]
    texts = [" ".join([*base, f"x{i}"]) for i in range(100)]

    def watched(make):
        def with_check(*args):
            work = make(*args)

            def checked(batches):
                def small():
                    for batch in batches:
                        assert batch.nbytes < 5_000_000, batch.nbytes
                        yield batch

                return work(small())

            return checked

        return with_check

    for step in ("_sign", "_confirm"):
        monkeypatch.setattr(near_dedup, step, watched(getattr(near_dedup, step)))
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    found = near_duplicates(documents(spark, texts).coalesce(1)).collect()
    assert {r.component_id for r in found} == {0}
    assert spark.conf.get(key, None) == before


def test_original_meets_thousands_of_versions(spark):
    """Versions that are each linked to the original, document 1500, but not to one another."""
    rng, words = random.Random(9), 240
    base = [f"w{i}" for i in range(words)]
    texts = []
    for i in range(3000):
        text = list(base)
        for at in [rng.randrange(24) + 24 * k for k in rng.sample(range(10), 4)] if i != 1500 else []:
            text[at] = f"x{i}"
        texts.append(" ".join(text))
    found = near_duplicates(documents(spark, texts).repartition(8), 5, 84).collect()
    assert len(found) == 3000 and {r.component_id for r in found} == {0}


def test_neighbours_in_different_tasks_are_linked(spark):
    """With more tasks than rows, no task holds two neighbours."""
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    text = " ".join(f"w{i}" for i in range(200))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = near_duplicates(documents(spark, [text, text + " more"])).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [r.component_id for r in found] == [0, 0]


def test_parity_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(4)
    for common, apart in [(0, 1), (150, 20), (150, 60), (3000, 900)]:
        values = np.unique(rng.integers(0, 2**63, common + apart, dtype=np.uint64))
        one, two = values[: common + apart // 2], np.concatenate([values[:common], values[common + apart // 2 :]])
        flipped = int(np.bitwise_count(_parity(one) ^ _parity(two)).sum())
        assert flipped <= apart and flipped % 2 == apart % 2 and (apart > 60 or flipped >= 0.7 * apart)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(7, i) for i in range(8, 30)] + [(5, 5), (201, 200), (200, 201), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = dict.fromkeys(range(100, 161), 100) | dict.fromkeys(range(7, 30), 7) | {200: 200, 201: 200}
    assert found == want


def brute_removal(texts, length):
    first, out = {}, {}
    for i, t in enumerate(texts):
        words = (t or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - length + 1):
            if first.setdefault(tuple(words[k : k + length]), i) < i:
                gone[k : k + length] = [True] * length
        out[i] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)
    return out


@pytest.mark.parametrize("length", [2, 5, 13])
def test_removed_words_match_all_windows(spark, length):
    rng = random.Random(length)
    shared = [" ".join(f"s{rng.randrange(90)}" for _ in range(rng.randint(4, 40))) for _ in range(6)]
    texts = [
        " ".join(rng.choice([rng.choice(shared), f"u{rng.randrange(10**6)}", "the the the"]) for _ in range(rng.randint(0, 12)))
        for _ in range(120)
    ]
    want = brute_removal(texts, length)
    for r in remove_repeats(documents(spark, texts).repartition(4), length, with_text=True).collect():
        assert (r.n_words, r.n_removed, r.kept_text) == want[r.doc_id]
        assert r.kept_sha256 == hashlib.sha256(r.kept_text.encode()).hexdigest()


def test_odd_rows_and_empty_tables(spark):
    odd, none = odd_documents(spark), documents(spark, [])
    near = near_duplicates(odd).collect()
    assert len(near) == odd.count() and {r.component_id for r in near if r.doc_id in (3, 4)} == {3}
    assert all(r.kept and r.n_shingles == 0 for r in near if r.doc_id < 3)
    passages = {r.doc_id: r for r in remove_repeats(odd).collect()}
    assert passages[0].n_words == 0 and passages[7].n_removed == 0 and passages[7].n_words == 120_000
    assert near_duplicates(none).count() == 0 == remove_repeats(none).count()
