"""Quality and language models on made-up texts: held-out accuracy, exact small cases, odd rows."""

from __future__ import annotations

import itertools
import math
import random
import types

import numpy as np
import pyarrow as pa
import pytest

from kairos.llm import language, quality
from tests.llm.rows import documents, odd_documents

WORDS = {
    "en": "the of and that with from have this which there people water would first".split(),
    "fr": "le des une que dans pour avec cette sont mais leur comme aussi être".split(),
    "de": "der und nicht eine auch werden über können zwischen schon wieder immer".split(),
}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(1)
    langs = [rng.choice(list(WORDS)) for _ in range(400)]
    good = [rng.random() < 0.7 for _ in langs]
    texts = [
        prose(rng, lang, 80) if ok else " | ".join(f"{w}$$$" for w in prose(rng, lang, 40).split())
        for lang, ok in zip(langs, good, strict=True)
    ]
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    return documents(spark, texts, lang=langs), labels, langs, good


def test_quality_of_held_out_texts(spark, mixed):
    docs, labels, _, good = mixed
    rows = [r for r in quality.score_quality(docs, quality.train_quality(docs, labels)).collect() if r.held_out]
    assert len(rows) > 40 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert np.mean([r.predicted == good[r.doc_id] for r in rows]) > 0.95


def test_quality_dictionaries_learn_from_whole_texts():
    """The texts are made up: a long header that all share, then words of their own."""
    rng = random.Random(1)
    texts = [b"header " * 400 + b" ".join(b"late%d" % rng.randrange(300) for _ in range(400)) for _ in range(60)]
    assert b"late" in quality._dictionary(texts)


@pytest.mark.parametrize("good", [0, 1])
def test_empty_texts_score_as_their_labels_say(spark, mixed, good):
    docs, labels, _, _ = mixed
    blank = spark.createDataFrame([(1000 + i, "" if i % 2 else None) for i in range(40)], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(blank)
    labels = labels.unionByName(blank.selectExpr("doc_id", f"{good} AS quality"))
    found = quality.score_quality(docs, quality.train_quality(docs, labels)).where("doc_id >= 1000").collect()
    assert len(found) == 40 and all(r.predicted == good and abs(r.score - good) < 0.1 for r in found)


def test_quality_never_learns_from_held_out_labels(spark, mixed):
    docs, labels, _, _ = mixed
    model = quality.train_quality(docs, labels)
    turned = labels.selectExpr("doc_id", "if(crc32(cast(cast(doc_id as string) as binary)) % 5 = 0, 1 - quality, quality) AS quality")
    again = quality.train_quality(docs, turned)
    assert model.good == again.good and model.bad == again.bad and model.bias == again.bias


def test_language_of_held_out_texts(spark, mixed):
    docs, _, langs, _ = mixed
    model = language.train_languages(docs, language.vocabulary_path())
    rows = [r for r in language.identify_language(docs, model).collect() if r.held_out]
    assert len(rows) > 40 and np.mean([r.lang_pred == langs[r.doc_id] for r in rows]) > 0.97


def test_word_probability_is_the_sum_over_all_segmentations():
    parts = [b"a", b"b", b"ab", b"ba", b"aba"]
    pieces = [np.array(sorted(int.from_bytes(p, "little") for p in parts if len(p) == n), np.uint64) for n in range(1, 9)]
    flat = [int(x).to_bytes(n, "little") for n, known in enumerate(pieces, 1) for x in known]
    p = np.array([[0.1 + 0.07 * i] for i in range(len(flat))])

    def total(word):
        if not word:
            return 1.0
        return sum(p[i, 0] * total(word[len(x) :]) for i, x in enumerate(flat) if word.startswith(x))

    model = language.LanguageModel(["x"], pieces, p)
    words = ["".join(w) for n in range(1, 6) for w in itertools.product("ab", repeat=n)]
    scores = model.text_scores(pa.array(words + [" ".join(words[:5])]))[:, 0]
    assert scores[:-1] == pytest.approx([math.log(total(w.encode())) for w in words])
    assert scores[-1] == pytest.approx(sum(scores[:5]))


def test_odd_rows_and_tables_without_labels(spark, mixed):
    docs, labels, _, _ = mixed
    odd, none = odd_documents(spark), documents(spark, [])
    model = quality.train_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(odd, model).collect()}
    assert scores[0] == scores[1] == pytest.approx(np.mean([r.quality for r in labels.collect()]), abs=0.1) and len(scores) == 10
    assert quality.score_quality(none, model).count() == 0
    blank = quality.train_quality(none, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, blank).collect()} == {0.5}
    spoken = language.train_languages(docs, language.vocabulary_path())
    found = {r.doc_id: r for r in language.identify_language(odd, spoken).collect()}
    assert {found[i].lang_pred for i in (0, 1, 2)} == {"und"} and found[7].lang_pred in WORDS
    untaught = language.train_languages(none, language.vocabulary_path())
    assert {r.lang_pred for r in language.identify_language(odd, untaught).collect()} == {"und"}


def test_good_documents_leave_in_small_batches():
    """A batch of 10 MB is filtered piece by piece, and no document is lost or moved."""
    steps = []
    source = types.SimpleNamespace(mapInArrow=lambda step, schema: steps.append(step), schema=None)
    quality.good_documents(source, quality.QualityModel(b"", b"", np.zeros(3), 1.0, 0.0))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(1001), "text": [*["ten bytes " * 1000] * 1000, None]})
    parts = list(steps[0]([batch]))
    assert max(part.nbytes for part in parts) < 3_000_000
    assert [i for part in parts for i in part.column("doc_id").to_pylist()] == list(range(1000))
