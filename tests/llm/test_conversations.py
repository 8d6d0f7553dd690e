"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pandas as pd
import pytest

from siteprofile.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, lang string"
FITS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns, price):
    """Cost, edits and repaired turns, trying every edit of ``(role, text, fault)`` from the front."""

    @lru_cache(None)
    def best(i, last, inserts):
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def way(cost, edit, rest, *turn):
            ways.append((cost + rest[0], edit + rest[1], turn + rest[2]))

        fitting = [r for r in FITS[last] if r != "s"]
        for r in fitting if inserts < 2 else ():
            way(price.insert, "I", best(i, r, inserts + 1), (NAMES[r], ""))
        if i < len(turns):
            role, text, fault = turns[i]
            way(price.delete, "D", best(i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                extra = price.unfinished * (fault == "truncated")
                if role[:1] and role[:1] in FITS[last]:
                    way(extra, "K", best(i + 1, role[:1], 0), (role, text))
                for r in fitting:
                    way(price.rerole + extra, "R", best(i + 1, r, 0), (NAMES[r], text))
        return min(ways, default=(10**6, "", ()))

    return best(0, "", 0)


def expected(rows, price):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, turns = set(), []
    for _, role, text in rows:
        end = (text or "").strip(" \t\n\x0b\x0c\r")[-1:]
        turns.append((role or "", text or "", "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = {r[0] for r in rows if r[0] is not None}
    faults = [t[2] for t in turns]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, left = cheapest(tuple(turns), price)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), left


@pytest.fixture(scope="module")
def made():
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Ends. ", "é"]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", None, ""]
    return {c: [(rng.choice([*range(9), None]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for c in range(150)}


# Cheap insertions make them part of the best repairs.
@pytest.mark.parametrize("price", [C.Costs(), C.Costs(rerole=2, delete=4, insert=1, unfinished=3)])
def test_repairs_are_the_cheapest(spark, made, price):
    turns = spark.createDataFrame([(c, *r, "en") for c, rows in made.items() for r in rows], SCHEMA)
    want = {c: expected(rows, price) for c, rows in made.items()}
    assert {r[0]: tuple(r)[1:] for r in C.repair_report(turns, price).collect()} == {c: w[0] for c, w in want.items()}
    left = {}
    for r in C.repair_conversations(turns, price).orderBy("conv_id", "place").collect():
        left.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert left == {c: [*w[1]] for c, w in want.items() if w[1]}
    assert C.repair_report(turns.limit(0)).count() == C.repair_conversations(turns.limit(0)).count() == 0


def test_long_conversations_go_through_a_file(monkeypatch):
    monkeypatch.setattr(C, "SPOOL", 1000)
    rows = [("7", i, True, ("user", "assistant")[i % 2] if i % 97 else "user", f"Turn {i}.", "") for i in range(20_000)]
    columns = ["conv_id", "turn", "numbered", "role", "text", "fault"]
    batches = (pd.DataFrame(rows[i : i + 3000], columns=columns) for i in range(0, len(rows), 3000))
    (found,) = C.stream_conversations(batches, C.Costs())
    audit, left = found.audit(), [*found.repaired()]
    assert len(audit) == 20_000 and found.cost == audit.count("R") + 2 * audit.count("D") > 0
    assert [t[0] for t in left] == ["user", "assistant"] * (len(left) // 2)
