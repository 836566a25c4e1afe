"""Repairing the turns of conversations so that they follow the order of roles.

A conversation may begin with one system turn; then user and assistant take turns,
and the assistant has the last word. A generalised LR parser reads the turns and
may keep each one, give it another role or delete it, and may insert a turn anywhere,
each at a cost. All repairs tried so far share one graph of stacks: those with equal
tops go on in the same way, so only the one with the smallest cost, and then the
smallest audit, stays. Once all that are left agree on their first edits, the
repaired turns up to there are final and leave the parser. So a conversation of any
length takes little memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What each edit costs. Turns that end in mid-sentence cost CUT more unless they are deleted.
RENAME, DELETE, INSERT, CUT = 3, 4, 3, 3
_SPACE = " \t\n\v\f\r"
_ROLES = {"u": "user", "a": "assistant"}
#: From the top of a stack and the next role to the new top. Reading the assistant reduces it and the
#: user before it, and all such pairs before them, to one symbol: pairs.
_SHIFT = {
    ("start", "s"): "system",
    ("start", "u"): "user",
    ("system", "u"): "user",
    ("pairs", "u"): "user",
    ("user", "a"): "pairs",
}
_COMPLETE = ("start", "pairs")
#: Two inserted turns and one deleted lead from any top to whatever another top can still become.
_HOPELESS = 2 * INSERT + DELETE


class _Repair(NamedTuple):
    """The best way to the top of a stack: its cost, its edits and the turns it gives since the last final ones."""

    cost: int
    audit: str
    turns: tuple | None

    def then(self, cost: int, edit: str, turn: tuple[str, str] | None = None) -> _Repair:
        return _Repair(self.cost + cost, self.audit + edit, (self.turns, turn) if turn else self.turns)


def _listed(turns: tuple | None) -> list[tuple[str, str]]:
    out = []
    while turns:
        turns, turn = turns
        out.append(turn)
    return out[::-1]


class Parser:
    """Reads the turns of one conversation."""

    def __init__(self):
        self.tops = {"start": _Repair(0, "", None)}
        self.audit, self.cost = [], 0
        self._insert(self.tops)

    @staticmethod
    def _offer(tops: dict[str, _Repair], top: str, repair: _Repair) -> bool:
        """Merge a stack with the one that has the same top."""
        old = tops.get(top)
        if old is None or repair[:2] < old[:2]:
            tops[top] = repair
            return True
        return False

    def _insert(self, tops: dict[str, _Repair]) -> None:
        waiting = sorted(tops, key=lambda top: tops[top][:2])
        while waiting:
            top = waiting.pop(0)
            for role, name in _ROLES.items():
                after = _SHIFT.get((top, role))
                if after and self._offer(tops, after, tops[top].then(INSERT, "I", (name, ""))):
                    waiting.append(after)

    def read(self, role: str, text: str, fault: str | None) -> list[tuple[str, str]]:
        """Take the next turn; returns repaired turns that are final."""
        tops: dict[str, _Repair] = {}
        extra = CUT if fault == "truncated" else 0
        for top, repair in self.tops.items():
            self._offer(tops, top, repair.then(DELETE, "D"))
            if fault in ("blank", "duplicate"):
                continue
            after = _SHIFT.get((top, role[:1]))
            if after:
                self._offer(tops, after, repair.then(extra, "K", (role, text)))
            for other, name in _ROLES.items():
                after = _SHIFT.get((top, other))
                if after:
                    self._offer(tops, after, repair.then(RENAME + extra, "R", (name, text)))
        self._insert(tops)
        least = min(repair.cost for repair in tops.values())
        self.tops = {top: repair for top, repair in tops.items() if repair.cost <= least + _HOPELESS}
        return self._settle()

    def _settle(self) -> list[tuple[str, str]]:
        """Let go of the edits that all repairs left have in common."""
        audits = [repair.audit for repair in self.tops.values()]
        common = os.path.commonprefix(audits)
        if not common:
            return []
        # Each edit but a deletion gives one turn.
        n = len(common) - common.count("D")
        done: list[tuple[str, str]] = []
        least = min(repair.cost for repair in self.tops.values())
        for top, repair in self.tops.items():
            turns = _listed(repair.turns)
            done, rest = turns[:n], None
            for turn in turns[n:]:
                rest = (rest, turn)
            self.tops[top] = _Repair(repair.cost - least, repair.audit[len(common) :], rest)
        self.audit.append(common)
        self.cost += least
        return done

    def finish(self) -> tuple[int, str, list[tuple[str, str]]]:
        """Cost and edits of the whole conversation, and its last repaired turns."""
        best = min((self.tops[top] for top in _COMPLETE if top in self.tops), key=lambda repair: repair[:2])
        return self.cost + best.cost, "".join(self.audit) + best.audit, _listed(best.turns)


_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


class _Conversation:
    def __init__(self, conv_id):
        self.conv_id, self.parser, self.place = conv_id, Parser(), 0
        self.count = dict.fromkeys(_REPORT, 0)
        self.turn, self.role = None, None

    def rows(self, turns: list[tuple[str, str]]) -> Iterator[tuple]:
        for role, text in turns:
            yield self.conv_id, self.place, role, text, *[None] * (len(_REPORT) + 1)
            self.place += 1

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        if fault:
            self.count[fault] += 1
        if self.role is not None:
            self.count["illegal"] += self.role[:1] + role[:1] not in ("su", "ua", "au")
            if turn is not None and self.turn is not None:
                self.count["gaps"] += max(turn - self.turn - 1, 0)
        self.turn, self.role = turn, role
        yield from self.rows(self.parser.read(role, text, fault))

    def finish(self) -> Iterator[tuple]:
        self.count["cost"], audit, turns = self.parser.finish()
        yield from self.rows(turns)
        yield self.conv_id, None, None, None, *self.count.values(), audit


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, out, kinds = None, [], None

    def batch() -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "role", "text", *_REPORT, "audit"])

    for rows in batches:
        kinds = [rows["conv_id"].type, pa.int64(), pa.string(), pa.string(), *[pa.int64()] * len(_REPORT), pa.string()]
        for conv_id, *turn in zip(*(column.to_pylist() for column in rows.columns)):
            if current is None or conv_id != current.conv_id:
                if current:
                    out.extend(current.finish())
                current = _Conversation(conv_id)
            out.extend(current.read(*turn))
            if len(out) >= 4096:
                yield batch()
    if current:
        out.extend(current.finish())
    if out:
        yield batch()


def repair(turns: DataFrame) -> DataFrame:
    """The repaired turns of every conversation, each followed by a row with its report.

    Takes conv_id, turn, role and text; other columns are ignored. Turns are read by
    turn (nulls first), then role, then text. Returns conv_id, place (from 0), role and
    text of the repaired turns in order. In the report of a conversation these three
    are null; it has gaps (numbers missing between the first and last turn), blank,
    duplicate and truncated (turns by their first fault: no visible character, role and
    text seen earlier, no end of a sentence), illegal (neighbours whose roles can't
    follow each other), cost and audit (the edits: Keep, Rename the role, Delete, Insert).
    Blank and duplicate turns are always deleted. A null role or text counts as one
    space, and rows without conv_id as one conversation. A role is known by its first
    letter; an empty or unknown one can't be kept.

    All rows of a conversation are sorted by Spark and pass through one task as a
    stream, since each depends on those before it.
    """
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    # Numbering and sorting by conversation needs no other shuffle.
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(again, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    rows = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    report = ", ".join(f"{c} long" for c in _REPORT)
    return rows.mapInArrow(_repaired, f"conv_id {kind}, place long, role string, text string, {report}, audit string")


def with_digest(repaired: DataFrame) -> DataFrame:
    """The report of each conversation with repaired_sha256, a digest of its repaired ``role:text`` lines.

    Takes the rows of ``repair`` as they come, without shuffling them again.
    """
    names = [c for c in repaired.columns if c not in ("place", "role", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        digest = hashlib.sha256()
        for batch in batches:
            found = []
            for place, role, text in zip(*(batch[c].to_pylist() for c in ("place", "role", "text"))):
                if place is None:
                    found.append(digest.hexdigest())
                    digest = hashlib.sha256()
                else:
                    digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            reports = batch.filter(batch["place"].is_null())
            yield pa.RecordBatch.from_arrays([*(reports[c] for c in names), pa.array(found, pa.string())], [*names, "repaired_sha256"])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in repaired.schema if f.name in names]
    return repaired.mapInArrow(run, ", ".join([*kinds, "repaired_sha256 string"]))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report and digest of every conversation of ``conversations`` (conv_id), also of those without turns."""
    found = with_digest(repair(turns))
    every = conversations.select(F.col("conv_id").alias("own_id")).distinct()
    return every.join(found, F.col("own_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("own_id").alias("conv_id"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _REPORT),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
