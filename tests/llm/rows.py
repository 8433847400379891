"""Small document tables that the tests build; all their texts are made up."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en", source="site"):
    """Documents 0, 1, ... with the given texts; ``lang`` and ``source`` are one value or a list."""
    pick = lambda v, i: v[i] if isinstance(v, list) else v
    rows = [(i, t, pick(lang, i), pick(source, i), None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """NULLs in every column but the id, empty and blank texts, ties, a repeated row, a very long text and clashing extra columns."""
    long = "lorem ipsum " * 60_000
    texts = [None, "", " \t\n", "one", "one", "\x1cone two", "ünï 漢字 🙂 " * 3, long, "x" * 200_000, "a b c d e f g h"]
    docs = documents(spark, texts, lang=[None, "en", "fr"] * 3 + ["en"], source=[None, "a"] * 5)
    again = docs.where("doc_id = 9")
    odd = docs.unionByName(again)
    for name in ("size", "digest", "kept", "score", "start", "h", "component_id", "failed"):
        odd = odd.selectExpr("*", f"'clash' AS {name}")
    return odd
