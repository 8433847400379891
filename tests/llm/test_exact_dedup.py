"""Exact duplicates against a plain Python grouping."""

from __future__ import annotations

import hashlib
import random
import re

from kairos.llm.exact_dedup import exact_duplicates
from tests.llm.rows import documents, odd_documents


def expected(rows):
    groups = {}
    for i, text in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(key, []).append((-len(text or ""), i))
    return sorted(
        (-n_i[1], min(g)[1], len(g), n_i[1] == min(g)[1], hashlib.sha256(key.encode()).hexdigest())
        for key, g in groups.items()
        for n_i in g
    )


def found(df):
    return sorted((-r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect())


def test_matches_plain_grouping_with_frequent_and_rare_texts(spark):
    rng = random.Random(3)
    texts = ["hot text"] * 90 + [rng.choice(["a b", "ab", "a\tb ", "ü b", None, "", " "]) for _ in range(60)]
    texts += [f"only {i}" for i in range(50)]
    docs = documents(spark, texts)
    want = expected([(i, t) for i, t in enumerate(texts)])
    assert found(exact_duplicates(docs)) == want
    assert found(exact_duplicates(docs, heavy=1, tracked=8)) == want  # the sketch never changes the result


def test_odd_rows_and_empty_table(spark):
    rows = {r.doc_id: r for r in exact_duplicates(odd_documents(spark)).collect()}
    assert rows[2].kept and rows[0].keep_id == 2 and rows[0].group_size == 3  # the longest of NULL, empty and blank
    assert rows[3].kept and not rows[4].kept
    assert rows[9].group_size == 2 and rows[9].kept
    assert exact_duplicates(documents(spark, [])).count() == 0
