"""Personal data in texts: exact patterns, and a classifier for what patterns alone can't decide.

Email addresses, IP addresses, card numbers and phone numbers are found by their
patterns and checks.  Credentials and numbers without a country code are only candidates:
three labelers (their shape, a gazetteer of words before them, the punctuation around
them) vote on each.  Expectation-maximisation on the counts of vote patterns estimates how reliable
each labeler is, without any labelled text.  The resulting probabilities train a naive
Bayes classifier on features of the span, which has the last word.

Everything that touches rows is built-in column expressions.  The driver sees one count per
combination of votes and features, of which there are a few hundred whatever the data.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kairos.llm.tables import stored

#: Patterns by kind.  Possessive quantifiers and the look at what stands before keep them linear on
#: very long runs of one sort of character; they match what the plain patterns match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

#: Candidates: letters and digits in one piece of 16 characters or more, and numbers grouped as phone or identity numbers are.
_SECRET = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+"
_NUMBER = r"(?<![0-9.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{2,3}[\x20.-][0-9]{4}(?![0-9.-]*[0-9])"
#: Emails and full phone numbers are matched along, so that no candidate lies inside one.
CANDIDATE = f"{PHONE}|{EMAIL}|{_SECRET}|{_NUMBER}"
KINDS = [*BASE, "secret", "number"]

#: Words that announce a credential or a personal number.
GAZETTEER = (
    "token|secret|password|passwd|pwd|api_key|apikey|access_key|auth|bearer|credential|"
    "phone|telephone|tel|mobile|cell|fax|call|ssn|passport|iban|account|licence|license"
)
LABELERS = ("shape", "gazetteer", "context")
FEATURES = ("kind", "length", "digits", "before", "after")
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _matches(rows: DataFrame, pattern: str, context: int = 0) -> DataFrame:
    """Every match of a pattern: doc_id, version, match, start, end (code points), and text before and after if asked for.

    Splitting at the matches gives the gaps between them; running sums over gaps and matches
    give the places.
    """
    pieces = F.transform(
        F.split("text", pattern, -1),
        lambda p: F.struct(F.length(p).alias("gap"), F.right(p, F.lit(context)).alias("before"), F.left(p, F.lit(context)).alias("after")),
    )
    found = rows.withColumn("matches", F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).where(F.size("matches") > 0)
    parts = found.select("doc_id", "version", "matches", pieces.alias("pieces")).select(
        "doc_id", "version", F.posexplode(F.arrays_zip("matches", "pieces", F.slice("pieces", 2, 2**31 - 1).alias("next")))
    )
    # rows that repeat a document and its text are one row here
    parts = parts.select("doc_id", "version", "pos", F.col("col.matches").alias("match"), "col.pieces.gap", "col.pieces.before", F.col("col.next.after").alias("after"))
    parts = parts.where("match is not null").dropDuplicates(["doc_id", "version", "pos"])
    so_far = Window.partitionBy("doc_id", "version").orderBy("pos")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    return parts.select("doc_id", "version", "match", "before", "after", end.alias("end")).withColumn("start", F.col("end") - F.length("match"))


def _valid(kind: str) -> Column:
    match = F.col("match")
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", F.substring(digits, 1, 19))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _candidates(rows: DataFrame) -> DataFrame:
    """Candidate spans with their votes (1 yes, -1 no, 0 no opinion) and features."""
    match, before, after = F.col("match"), F.col("before"), F.col("after")
    secret = match.rlike("[A-Za-z]")
    switches = F.regexp_count(match, F.lit("[0-9][A-Za-z]|[A-Za-z](?=[0-9])"))
    shape = F.when(secret, F.when((switches >= 4) & (F.length(match) >= 20), 1).when(switches <= 1, -1).otherwise(0)).otherwise(
        F.when(match.startswith("("), 1).when(match.contains("."), -1).otherwise(0)
    )
    announced = before.rlike(rf"(?i)(?:^|[^a-z])(?:{GAZETTEER})[^a-z]*$")
    assigned = before.rlike(r"[=:][\x20\"']*$")
    free = before.rlike(r"(?:^|[\s\"'=:(])$")
    return (
        _matches(rows, CANDIDATE, context=24)
        .where(~match.startswith("+") & ~match.contains("@"))
        .select(
            "doc_id",
            "version",
            "start",
            "end",
            shape.alias("shape"),
            F.when(announced, 1).otherwise(-1).alias("gazetteer"),
            F.when(assigned, 1).when(~free, -1).otherwise(0).alias("context"),
            F.when(secret, F.lit(KINDS.index("secret"))).otherwise(KINDS.index("number")).alias("kind"),
            F.least(F.floor(F.length(match) / 8), F.lit(6)).cast("int").alias("length"),
            F.floor(F.length(F.regexp_replace(match, "[^0-9]", "")) * 4 / F.length(match)).cast("int").alias("digits"),
            F.when(before.rlike("[\"']$"), 2).when(before.rlike("[=:]\\s*$"), 1).otherwise(0).alias("before"),
            F.when(after.rlike("^[\"']"), 1).otherwise(0).alias("after"),
        )
    )


def labeler_reliability(patterns: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """For each pattern of votes the probability that the span is personal data, by expectation-maximisation.

    ``patterns`` counts how often each pattern occurs.  Each labeler has, for true and for false spans, its own
    distribution over yes, no and no opinion.  The start is the votes' majority.
    """
    belief = {p: min(max(0.5 + 0.4 * sum(p) / len(p), 0.05), 0.95) for p in patterns}
    for _ in range(rounds):
        total = [0.0, 0.0]
        votes = [defaultdict(lambda: 0.1), defaultdict(lambda: 0.1)]  # a little of every vote, so none is impossible
        for p, n in patterns.items():
            for side, share in enumerate((1 - belief[p], belief[p])):
                total[side] += n * share
                for labeler, vote in enumerate(p):
                    votes[side][labeler, vote] += n * share
        for p in patterns:
            log = [
                math.log(total[side] + 0.1) + sum(math.log(votes[side][k, v] / (total[side] + 0.3)) for k, v in enumerate(p))
                for side in (0, 1)
            ]
            belief[p] = 1 / (1 + math.exp(min(max(log[0] - log[1], -50), 50)))
    return belief


def train_classifier(counts: list[tuple[tuple[int, ...], tuple[int, ...], int]]) -> tuple[float, dict[tuple[str, int], float]]:
    """Bias and weight of every feature value, from counts of (votes, features).

    Without any candidate the bias rejects everything.
    """
    if not counts:
        return -1.0, {}
    patterns: dict[tuple[int, ...], float] = defaultdict(float)
    for votes, _, n in counts:
        patterns[votes] += n
    belief = labeler_reliability(patterns)
    sides, seen = [0.5, 0.5], defaultdict(lambda: [0.5, 0.5])
    for votes, features, n in counts:
        for side, share in enumerate((1 - belief[votes], belief[votes])):
            sides[side] += n * share
            for name, value in zip(FEATURES, features, strict=True):
                seen[name, value][side] += n * share
    weights = {key: math.log(yes / sides[1]) - math.log(no / sides[0]) for key, (no, yes) in seen.items()}
    return math.log(sides[1] / sides[0]), weights


def _classified(candidates: DataFrame) -> DataFrame:
    """The candidates that the classifier, trained on all of them, accepts."""
    rows = candidates.groupBy(*LABELERS, *[F.col(f).alias(f"f_{f}") for f in FEATURES]).count().collect()
    cut = len(LABELERS)
    bias, weights = train_classifier(sorted((tuple(r[:cut]), tuple(r[cut:-1]), r["count"]) for r in rows))
    score = F.lit(bias)
    for name in FEATURES:
        values = {v: w for (feature, v), w in weights.items() if feature == name}
        if values:
            score = score + F.coalesce(F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col(name)], F.lit(0.0))
    return candidates.where(score > 0).select("doc_id", "version", "kind", "start", "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    A span is kind:start:end in code points, end exclusive; spans are ordered by kind (email, ip, card,
    phone, secret, number) and start and joined by commas.  base_sha256 is the digest of those of the first four kinds, which
    patterns and checks alone decide.  A NULL text counts as empty and has no spans.  Rows that repeat a
    document get the same result each.  ``docs`` needs doc_id and text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    digits = rows.where(F.col("text").rlike("[0-9]"))
    spans = _classified(stored(_candidates(digits), "span_candidates"))
    for number, (kind, pattern) in enumerate(BASE.items()):
        having = rows.where(F.contains("text", F.lit("@"))) if kind == "email" else digits
        found = _matches(having, pattern).where(_valid(kind))
        spans = spans.unionByName(found.select("doc_id", "version", F.lit(number).alias("kind"), "start", "end"))
    names = F.array(*[F.lit(k) for k in KINDS])
    of_document = spans.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("found"))
    shown = lambda found: F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    found = F.coalesce("found", F.array().cast(of_document.schema["found"].dataType))
    base = F.filter("found", lambda s: s["kind"] < len(BASE))
    count = lambda number: F.size(F.filter("found", lambda s: s["kind"] == number)).cast("long")
    return (
        rows.select("doc_id", "version")
        .join(of_document, ["doc_id", "version"], "left")
        .select("doc_id", found.alias("found"))
        .select(
            "doc_id",
            *[count(number).alias(f"n_{kind}") for number, kind in enumerate(BASE)],
            F.sha2(shown(base), 256).alias("base_sha256"),
            shown(F.col("found")).alias("spans"),
        )
    )
