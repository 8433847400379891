"""Host rules, personal data and the pipeline; all texts, addresses and credentials are made up."""

from __future__ import annotations

import random
import re


import corpus_pipeline
from kairos.llm.host_rules import host_verdicts, judge_documents, text_figures
from kairos.llm.personal_data import find_personal_data, labeler_reliability
from tests.llm.rows import documents, odd_documents


def figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_figures_match_plain_counting(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a ", "b ", "é\n", "#c ", "\t", "a b a ", "\n", "d\x0b"]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    for r in text_figures(documents(spark, texts + [None, "", " \n \n"])).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == figures((texts + [None, "", " \n \n"])[r.doc_id])


def test_small_hosts_are_shrunk_and_bad_hosts_dropped(spark):
    rows = [("bad", True)] * 95 + [("bad", False)] * 5 + [("tiny", True)]
    rows += [(f"h{i}", k == 0) for i in range(30) for k in range(20)]
    verdicts = {r.source: r for r in host_verdicts(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()}
    assert verdicts["bad"].host_failed and verdicts["bad"].shrunk_rate < 0.95
    assert not verdicts["tiny"].host_failed and verdicts["tiny"].shrunk_rate < 0.5


def test_verdicts_on_odd_rows(spark):
    docs = odd_documents(spark)
    rows = judge_documents(docs).collect()
    assert len(rows) == docs.count() and all(r.base_failed and not r.kept for r in rows)
    assert judge_documents(documents(spark, [])).count() == 0


SPANS = {
    "mail a.b+c@mail.example.com_x@y.zz now": "email:5:27,email:27:34",
    "ü 10.0.0.1 and 1.2.3.999 and 1.2.3.4.5.6.7.8": "ip:2:10,ip:29:36,ip:37:44",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112": "card:5:24",
    "🙂 call +1 (555) 010-9999. or +12": "phone:7:24",
    "a@b @c.d x@@y.z.w": "",
}


def test_base_spans(spark):
    found = {r.doc_id: r.spans for r in find_personal_data(documents(spark, list(SPANS))).collect()}
    assert [found[i] for i in range(len(SPANS))] == list(SPANS.values())


def test_credentials_are_told_from_other_codes(spark):
    rng = random.Random(4)
    code = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    texts = [f'set token = "{code(40)}" here' for _ in range(30)] + [f"part/model-{'x' * 12}{i} in stock" for i in range(30)]
    found = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}
    assert all("secret:13:53" in found[i] for i in range(30)) and not any(found[i] for i in range(30, 60))


def test_reliability_follows_the_labelers_that_agree():
    belief = labeler_reliability({(1, 1, 1): 50, (-1, -1, -1): 50, (1, 1, -1): 5, (-1, -1, 1): 5})
    assert belief[1, 1, 1] > 0.95 and belief[-1, -1, -1] < 0.05 and belief[1, 1, -1] > 0.5 > belief[-1, -1, 1]


def test_spans_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = find_personal_data(docs).collect()
    assert len(rows) == docs.count() and not any(r.spans for r in rows)
    assert find_personal_data(documents(spark, [])).count() == 0


def test_pipeline_filters_merges_mixes_and_encodes(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda: " ".join(rng.choice("the water of people which first would there have from".split()) + str(rng.randrange(99)) for _ in range(90))
    good = [prose() for _ in range(120)]
    junk = [" | ".join("$$$" + w for w in prose().split()[:40]) for _ in range(60)]
    texts = good + junk + good[:20] + [t + " end" for t in good[20:40]]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 120)) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, ids = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), out.schema)
        ids[name] = {r.doc_id for r in docs.collect()}
    assert len(ids["quality_filter"] & set(range(120, 180))) <= 3 and len(ids["quality_filter"] & set(range(120))) >= 117
    assert ids["near_dedup"] <= set(range(120)) | ids["quality_filter"] and not ids["near_dedup"] & set(range(180, 220))
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert encoded and all(len(r.token_ids) == r.n_tokens > 0 for r in encoded)
