"""Repair of conversations against a search of all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from kairos.llm.conversations import WHITE, cheapest_edits, conversation_faults, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(rows, most_inserted=3):
    """Every way to edit (initial, must_go, cut) rows: cost, edits and the initials that result."""
    options = []
    for initial, must_go, cut in rows:
        own = [(4, "D", "")]
        if not must_go:
            own += [(3 * cut, "K", initial), (3 + 3 * cut, "R", "u"), (3 + 3 * cut, "R", "a")]
        options.append(own)
    inserts = [x for n in range(most_inserted + 1) for x in itertools.product("ua", repeat=n)]
    for chosen in itertools.product(*options):
        for new in inserts:
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), len(new)):
                cost, edits, initials = 3 * len(new), "", ""
                for i in range(len(rows) + 1):
                    here = [r for r, p in zip(new, places, strict=True) if p == i]
                    edits, initials = edits + "I" * len(here), initials + "".join(here)
                    if i < len(rows):
                        cost, edits, initials = cost + chosen[i][0], edits + chosen[i][1], initials + chosen[i][2]
                yield cost, edits, initials


def brute(rows):
    return min((cost, edits) for cost, edits, initials in all_edits(rows) if SOUND.fullmatch(initials))


def test_edits_are_the_cheapest_and_alphabetically_first():
    rng = random.Random(1)
    cases = [[(a, False, False) for a in roles] for n in range(4) for roles in itertools.product("sua ", repeat=n)]
    cases += [[(rng.choice("suuaa "), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(1, 4))] for _ in range(60)]
    for rows in cases:
        initials = "".join(r[0] for r in rows)
        assert cheapest_edits(initials, bytes(r[1] for r in rows), bytes(r[2] for r in rows)) == brute(rows), rows


def by_hand(rows):
    """Faults and edits of one conversation's (turn, role, text) rows, one by one."""
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    seen, facts, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        body = text.rstrip(WHITE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        facts.append((role[0], fault in ("blank", "duplicate"), fault == "truncated"))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in itertools.pairwise(facts))
    return gaps, *faults.values(), illegal, *brute(facts)


def test_faults_and_repaired_turns(spark):
    rng = random.Random(2)
    texts = ["Yes.", "No", "Why?", "", " \n", None, "So it is! ", "Well."]
    rows = []
    for conv in range(60):
        for _ in range(rng.randint(1, 4)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", None])
            rows.append((conv, rng.choice([None, 0, 1, 2, 3, 5]), role, rng.choice(texts), "clash"))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    repaired = {}
    for r in sorted(repair_conversations(turns).collect(), key=lambda r: (r.conv_id, r.position)):
        assert r.position == len(repaired.setdefault(r.conv_id, [])) + 1
        repaired[r.conv_id].append(f"{r.role}:{r.text}")
        assert (r.edit != "insert") or r.text == ""
    found = conversation_faults(turns).collect()
    assert {r.conv_id for r in found} == set(range(60))
    for r in found:
        want = by_hand([row[1:4] for row in rows if row[0] == r.conv_id])
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == want
        lines = repaired.get(r.conv_id, [])
        assert SOUND.fullmatch("".join(line[0] for line in lines))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_a_very_long_conversation(spark):
    turns = 100_000
    role = "CASE WHEN id = 7 THEN 'robot' WHEN id % 2 = 0 THEN 'user' ELSE 'assistant' END"
    long = spark.range(turns).selectExpr("0L AS conv_id", "id AS turn", f"{role} AS role", "concat(id, ' words.') AS text")
    (row,) = conversation_faults(long).collect()
    assert (row.cost, row.illegal, row.audit) == (3, 2, "K" * 7 + "R" + "K" * (turns - 8))


def test_empty_table_and_empty_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_faults(none).count() == 0 == repair_conversations(none).count()
    blank = spark.createDataFrame([(None, None, None, None, None)], SCHEMA)
    (row,) = conversation_faults(blank).collect()
    assert (row.conv_id, row.gaps, row.blank, row.audit, row.cost) == (None, 0, 1, "D", 4)
    assert repair_conversations(blank).count() == 0
