"""Placement on shards: balance, stability and plan."""

from __future__ import annotations

from collections import Counter

import pytest

from kairos.llm.sharding import lookup_table, place
from tests.llm.rows import odd_documents

NAMES = [f"s{i}" for i in range(20)]


def test_slots_are_shared_evenly_and_mostly_stay_when_a_shard_goes():
    before = lookup_table(NAMES)
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    fewer = NAMES[:7] + NAMES[8:]
    after = lookup_table(fewer)
    moved = sum(NAMES[a] != fewer[b] for a, b in zip(before, after, strict=True) if a != 7)
    assert moved < 0.1 * len(before)


def test_order_of_names_does_not_matter():
    turned = NAMES[::-1]
    assert [NAMES[i] for i in lookup_table(NAMES, 251)] == [turned[i] for i in lookup_table(turned, 251)]


def test_bad_arguments():
    for shards, size in (([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            lookup_table(shards, size)


def test_every_row_is_placed_by_its_key_without_a_shuffle(spark):
    docs = odd_documents(spark).repartition(3)
    placed = place(docs, NAMES, size=251)
    owner = lookup_table(NAMES, 251)
    rows = placed.collect()
    assert len(rows) == docs.count()
    assert all(r.shard == NAMES[owner[r.slot]] for r in rows)
    assert len({r.shard for r in place(docs, NAMES, key="lang", size=251).where("lang is null").collect()}) == 1
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert place(docs.limit(0), NAMES).count() == 0
