"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn, or
nothing.  Every row can be kept, given another role or deleted, and empty turns can be inserted; the cheapest
such edits are found by depth-first branch and bound.  Of equally cheap ones the alphabetically
first are taken, written as their initials (Delete, Insert, Keep, Rerole).

Each conversation is read as a sorted stream in which all its rows come twice, first without and then with their texts.
The search needs only a few bytes of every row, and texts pass through one by one, so a
conversation may be far longer than memory holds.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; TRUNCATED is added for a cut-off turn that is not deleted.
RESTORE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE = " \t\n\x0b\x0c\r"
_NEVER = 1 << 60
# What a repaired conversation consists of so far: nothing, a system turn, or up to a user or an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Where each of these goes with one more turn of a role (by its initial); other turns don't fit.
_NEXT = {
    (_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER,
}
#: After each of them, the role that an inserted or changed turn gets, and where that leads.
_WANTED = [("user", _USER), ("user", _USER), ("assistant", _ASSISTANT), ("user", _USER)]


def _row_edits(state: int, initial: str, must_go: bool, cut: bool) -> list[tuple[str, int, int]]:
    """Edits of the next row in alphabetical order: initial, cost and the state after it."""
    edits = [("D", DELETE, state)]
    if not must_go:
        if (state, initial) in _NEXT:
            edits.append(("K", TRUNCATED * cut, _NEXT[state, initial]))
        edits.append(("R", RESTORE + TRUNCATED * cut, _WANTED[state][1]))
    return edits


def cheapest_edits(initials: str, must_go: bytes, cut: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation's rows, alphabetically first among equals.

    Rows are given by the initials of their roles, whether they must be deleted, and whether they are cut off.
    A backward pass bounds from below what every suffix costs.  The search follows edits in alphabetical order, so
    whatever reaches a place later must be cheaper to be worth going on with.  It ends when no open branch can beat
    the incumbent.
    """
    n = len(initials)
    rest = array("q", [_NEVER]) * (4 * (n + 1))
    rest[4 * n + _NOTHING] = rest[4 * n + _ASSISTANT] = 0
    for i in range(n, -1, -1):
        at = 4 * i
        if i < n:
            for state in range(4):
                rest[at + state] = min(
                    cost + rest[at + 4 + after] for _, cost, after in _row_edits(state, initials[i], must_go[i], cut[i])
                )
        for _ in range(3):  # inserted turns lead on within the same row; more than three in a row are never needed
            for state in range(4):
                rest[at + state] = min(rest[at + state], INSERT + rest[at + _WANTED[state][1]])
    incumbent = rest[_NOTHING] + 1, ""  # the bound of the whole can be met, so nothing dearer is looked at
    reached = array("q", [_NEVER]) * (4 * (n + 1))
    path = bytearray()
    stack = [(0, 0, _NOTHING, 0, "")]  # length of the path before, row, state, cost so far, the edit that led here
    while stack:
        length, i, state, cost, edit = stack.pop()
        if cost + rest[4 * i + state] >= incumbent[0] or cost >= reached[4 * i + state]:
            continue
        reached[4 * i + state] = cost
        del path[length:]
        path += edit.encode()
        if i == n and state in (_NOTHING, _ASSISTANT):
            incumbent = cost, path.decode()
            continue
        branches = [("I", INSERT, _WANTED[state][1], i)]
        if i < n:
            branches += [(name, c, after, i + 1) for name, c, after in _row_edits(state, initials[i], must_go[i], cut[i])]
        for name, more, after, row in sorted(branches, reverse=True):
            if cost + more + rest[4 * row + after] < incumbent[0]:
                stack.append((len(path), row, after, cost + more, name))
    return incumbent


class _Conversation:
    """One conversation of a stream: first its rows without texts, then the rows again."""

    def __init__(self, key: object):
        self.key, self.initials, self.cut, self.blank, self.digests = key, [], bytearray(), bytearray(), bytearray()
        self.first = self.last = None
        self.turns = self.at = self.written = 0
        self.state, self.edits = _NOTHING, None

    def note(self, turn: int | None, role: str, digest: bytes, blank: bool, cut: bool) -> None:
        self.initials.append(role[:1])
        self.digests += digest
        self.blank.append(blank)
        self.cut.append(cut)
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn

    def search(self) -> None:
        """Count the faults and find the edits."""
        blank = np.frombuffer(bytes(self.blank), bool)
        repeated = np.ones(len(blank), bool)
        repeated[np.unique(np.frombuffer(bytes(self.digests), "V16"), return_index=True)[1]] = False
        repeated &= ~blank
        cut = np.frombuffer(bytes(self.cut), bool) & ~blank & ~repeated
        pairs = zip(self.initials, self.initials[1:], strict=False)
        self.faults = {
            "gaps": 0 if self.first is None else self.last - self.first + 1 - self.turns,
            "blank": int(blank.sum()),
            "duplicate": int(repeated.sum()),
            "truncated": int(cut.sum()),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairs),
        }
        initials = "".join(x or " " for x in self.initials)
        self.cost, self.edits = cheapest_edits(initials, (blank | repeated).tobytes(), cut.tobytes())
        self.initials = self.digests = self.blank = self.cut = None

    def _put(self, role: str | None, text: str, edit: str) -> tuple[int, str, str, str]:
        wanted, after = _WANTED[self.state]
        self.state = after if role is None else _NEXT[self.state, role[:1]]
        self.written += 1
        return self.written, role or wanted, text, edit

    def inserted(self) -> Iterator[tuple[int, str, str, str]]:
        """Turns to insert here: position, role, text and edit."""
        while self.edits[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._put(None, "", "insert")

    def pass_on(self, role: str, text: str) -> Iterator[tuple[int, str, str, str]]:
        """What becomes of the next row, after turns that are inserted before it."""
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit != "D":
            yield self._put(role if edit == "K" else None, text, "keep" if edit == "K" else "rerole")


def _stream(batches: Iterator[pa.RecordBatch], put: Callable, end: Callable) -> Iterator[pa.DataType]:
    """Repair a sorted stream: ``put`` gets every repaired turn and ``end`` every finished conversation.

    After each batch the type of conv_id is yielded, so that the caller can pass on what it has.
    """
    now, kind = None, None

    def close() -> None:
        for turn in now.inserted():
            put(now, turn)
        end(now)

    for batch in batches:
        kind = batch.column(0).type
        for key, again, turn, role, digest, blank, cut, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or key != now.key:
                if now is not None:
                    close()
                now = _Conversation(key)
            if not again:
                now.note(turn, role, digest, blank, cut)
                continue
            if now.edits is None:
                now.search()
            for repaired in now.pass_on(role, text):
                put(now, repaired)
        yield kind
    if now is not None:
        close()
        yield kind


def _sorted_rows(turns: DataFrame) -> DataFrame:
    """Each conversation's rows in order, once without and then once with their texts."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    ending = F.substring(F.rtrim(F.col("text"), F.lit(WHITE)), -1, 1)
    rows = rows.select(
        "conv_id", "turn", "role", F.unhex(F.md5(F.concat_ws("\0", "role", "text").cast("binary"))).alias("digest"),
        ending.alias("ending"), F.left("text", F.lit(40)).alias("opening"),
        F.posexplode(F.array(F.lit(None).cast("string"), "text")).alias("again", "text"),
    )
    order = ["conv_id", "again", F.col("turn").asc_nulls_first(), "role", "opening", "digest"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).select(
        "conv_id", "again", "turn", "role", "digest",
        (F.col("ending") == "").alias("blank"), (~F.col("ending").isin(".", "!", "?")).alias("cut"), "text",
    )


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(values, t) for values, t in zip(columns, types, strict=True)], names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations, a row per turn: conv_id, position (from 1), role, text and edit (keep, rerole or insert).

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  A conversation's rows are taken by turn, NULL
    first, and rows of one turn by role and text.  A NULL role fits nowhere and a NULL text is
    blank.  A blank row, or one whose role and text came before, is always deleted.
    """
    names, types = ["position", "role", "text", "edit"], [pa.int64(), pa.string(), pa.string(), pa.string()]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for kind in _stream(batches, lambda c, turn: out.append((c.key, *turn)), lambda c: None):
            yield _table(out, ["conv_id", *names], [kind, *types])
            out.clear()

    key = turns.schema["conv_id"].dataType.simpleString()
    return _sorted_rows(turns).mapInArrow(repair, f"conv_id {key}, position long, role string, text string, edit string")


def conversation_faults(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and initials of its cheapest edits, and a digest of what they give.

    gaps counts turn numbers that are missing between the first and the last; blank, duplicate and truncated count rows by their first
    fault; illegal counts neighbours whose roles can't follow each other.  repaired_sha256 is that of the repaired turns
    (see ``repair_conversations``) as lines of role:text.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = ["conv_id", *counts, "audit", "repaired_sha256"]
    types = [pa.int64()] * len(counts) + [pa.string(), pa.string()]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        digest = hashlib.sha256()

        def put(conversation: _Conversation, turn: tuple[int, str, str, str]) -> None:
            position, role, text, _ = turn
            digest.update(("\n" * (position > 1) + f"{role}:{text}").encode())

        def end(conversation: _Conversation) -> None:
            nonlocal digest
            out.append((conversation.key, *conversation.faults.values(), conversation.cost, conversation.edits, digest.hexdigest()))
            digest = hashlib.sha256()

        for kind in _stream(batches, put, end):
            yield _table(out, names, [kind, *types])
            out.clear()

    key = turns.schema["conv_id"].dataType.simpleString()
    longs = ", ".join(f"{name} long" for name in counts)
    return _sorted_rows(turns).mapInArrow(report, f"conv_id {key}, {longs}, audit string, repaired_sha256 string")
