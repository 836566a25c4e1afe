"""Conversation repair against trying edits in order of their cost. All turns here are made up."""

import hashlib
import heapq
import random
import re

from llm.conversation_repair import repair, repaired_conversations

FIELDS = "gaps blank duplicate truncated illegal cost audit repaired_sha256".split()


def _expected(turns):
    """The report of one conversation, given as (turn, role, text), by trying the cheapest edits first."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        seen_text = text.strip(" \t\n\v\f\r")
        faults.append(
            "blank" if not seen_text else "duplicate" if (role, text) in seen else "truncated" if seen_text[-1] not in ".!?" else ""
        )
        seen.add((role, text))
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
            return (gaps, *(faults.count(f) for f in FIELDS[1:4]), illegal, cost, audit, digest)
        steps = [(3, "I", 0, "user", ""), (3, "I", 0, "assistant", "")]
        if at < len(rows):
            _, role, text = rows[at]
            steps.append((4, "D", 1, None, None))
            if faults[at] in ("", "truncated"):
                more = 3 if faults[at] else 0
                steps += [(more, "K", 1, role, text), (3 + more, "R", 1, "user", text), (3 + more, "R", 1, "assistant", text)]
        for more, edit, read, role, text in steps:
            new = roles if role is None else roles + (role[:1] or "?")
            if re.fullmatch("s?(ua)*u?", new):
                own = lines if role is None else (*lines, f"{role}:{text}")
                heapq.heappush(heap, (cost + more, audit + edit, at + read, new, own))


def _found(spark, rows, every=None):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "0 cost")
    found = repaired_conversations(turns.repartition(3), every or turns)
    return {r.conv_id: tuple(r[f] for f in FIELDS) for r in found.collect()}


def test_equals_trying_all_edits(spark):
    random.seed(4)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = [f"Text {i}." for i in range(9)] + ["Same!", "cut off", "also cut", " \n", "", None, "Ends? \n"]
    rows = []
    for conv in range(400):
        for turn in range(random.randint(1, 7)):
            number = random.choice([turn, turn, turn, turn + 3, None])
            role = ("user", "assistant")[turn % 2] if conv % 2 else random.choice(roles)
            rows.append((conv, number, role, random.choice(texts)))
    rows += [(None, 0, "user", "A."), (None, 1, "assistant", "B.")]
    want = {c: _expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    got = _found(spark, rows)
    assert got.keys() == want.keys()
    for conv, report in want.items():
        assert got[conv] == report, [r for r in rows if r[0] == conv]


def test_turns_and_report_of_a_long_conversation(spark):
    n = 20_000
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(n) if i != 5000]
    rows.append((1, 7000, "tool", "Called."))
    found = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    (report,) = [r for r in found if r.place is None]
    assert (report.gaps, report.cost, len(report.audit)) == (1, 3 + 4, n + 1)
    turns = [r for r in found if r.place is not None]
    assert [r.place for r in turns] == list(range(n))
    assert [r.role for r in turns] == ["user", "assistant"] * (n // 2)


def test_conversations_without_turns(spark):
    none = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    every = spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    assert _found(spark, [], every) == {1: none, None: none}
    assert _found(spark, []) == {}
