"""Quality rules for documents, and verdicts on the hosts that they come from.

Rules fail single documents.  A host whose documents fail too often is then dropped
as a whole.  Hosts with few documents have noisy failure rates, so each rate is
shrunk towards the corpus with a beta prior fitted to all hosts (by the method of
moments).  Everything is built-in column expressions; a document's figures are
computed from its own words without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kairos.llm.tables import stored

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: A host goes when this share of its documents fails, after shrinking.
MAX_HOST_FAILURES = 0.5


def _repeated_words(windows: Column) -> Column:
    """Words covered by three-word windows whose hash occurs at least twice among ``windows``.

    Sorting (hash, place) pairs brings equal windows together; their places, in order, then cover
    words from the end of what is covered so far.
    """
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(sorted_pairs: Column) -> Column:
        same = lambda p, i: F.coalesce(F.get(sorted_pairs, i)["h"] == p["h"], F.lit(False))
        return F.sort_array(
            F.transform(F.filter(sorted_pairs, lambda p, i: same(p, i - 1) | same(p, i + 1)), lambda p: p["i"])
        )

    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    step = lambda acc, i: F.struct(
        (acc["covered"] + i + 3 - F.greatest(i, acc["end"])).alias("covered"), (i + 3).alias("end")
    )
    # an array of one element binds the sorted pairs, so that they are computed once
    return F.aggregate(F.flatten(F.transform(F.array(pairs), places)), start, step, lambda acc: acc["covered"])


def text_figures(docs: DataFrame, *keep: str) -> DataFrame:
    """doc_id, the columns of ``keep``, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of whole texts.

    n_dup_lines counts lines with a word that equal an earlier line; n_repeat_words counts words
    in three-word windows found at least twice in the text.  A NULL text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        "doc_id",
        *keep,
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    word = lambda i: F.get(F.col("words"), i)
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2))
    )
    counted = split.select(
        "doc_id",
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows"))).otherwise(0)
    return counted.withColumn("n_repeat_words", repeats.cast("long")).drop("windows")


def host_verdicts(figures: DataFrame) -> DataFrame:
    """One row per source: source, documents, failures, shrunk_rate and host_failed.  ``figures`` has source and base_failed."""
    hosts = figures.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("int")).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("variance"),
        F.avg(1 / F.col("documents")).alias("noise"),
    ).select("mean", (F.col("mean") * (1 - F.col("mean"))).alias("spread"), "variance", "noise")
    # variance of the true rates = variance seen - binomial noise; the prior counts as spread / variance - 1 documents
    true_variance = F.greatest(F.col("variance") - F.col("spread") * F.col("noise"), F.col("spread") * 0.001, F.lit(1e-9))
    weight = F.greatest(F.col("spread") / true_variance - 1, F.lit(1.0))
    shrunk = (F.col("failures") + F.col("mean") * F.col("prior")) / (F.col("documents") + F.col("prior"))
    return (
        hosts.crossJoin(F.broadcast(prior.select("mean", weight.alias("prior"))))
        .select("source", "documents", "failures", shrunk.alias("shrunk_rate"))
        .withColumn("host_failed", F.col("shrunk_rate") > MAX_HOST_FAILURES)
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the figures of its text, base_failed, host_failed and kept.

    A document fails the base rules with fewer than 50 words or with more than half of its words in
    repeated windows.  It is kept when neither it nor its host failed.  NULL and empty texts fail; a
    NULL source is a host like any other.  ``docs`` needs doc_id, source and text.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    figures = stored(text_figures(docs, "source").withColumn("base_failed", failed), "text_figures")
    hosts = host_verdicts(figures).select(F.col("source").alias("host"), "host_failed")
    return (
        figures.join(hosts, F.col("source").eqNullSafe(F.col("host")))
        .drop("source", "host")
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
    )
