"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn followed by pairs of
user and assistant turns. Turns can be kept, given another role or deleted, and
empty turns can be inserted; the cheapest edits follow from a dynamic programme
over the four places at which a conversation can stand.

Rows are dealt by conversation and sorted by turn, and tasks read them as a stream.
Only the four places' costs are carried from batch to batch. What leads back to
the best edits, four bytes a turn, and the turns themselves wait in a spool, which
moves to a temporary file when a conversation is too long for memory.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: White space, and what a finished turn ends with.
SPACE, ENDS = "\t\n\x0b\x0c\r ", ".!?"
#: Bytes of one conversation that stay in memory.
SPOOL = 8 << 20
CHUNK = 4096

#: Places by number: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn leads that begins with this letter; other turns do not fit.
FITS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The place after the user or assistant turn that fits next.
NEXT = (USER, USER, ASSISTANT, USER)
#: Turns that each place lacks before a conversation can end.
TO_END = (0, 2, 1, 0)
#: Edits of one turn, after up to two inserted ones; more are never cheaper.
EDITS = [inserts + edit for inserts in ("", "I", "II") for edit in "DKR"]


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    unfinished: int = 5


class Front(NamedTuple):
    """For each place the lowest cost above the common one (or None), and the rank of its edits in letter order."""

    costs: tuple = (0, None, None, None)
    ranks: tuple = (0, 0, 0, 0)


@lru_cache(maxsize=65_536)
def advance(front: Front, initial: str, fault: str, price: Costs) -> tuple[int, Front, bytes]:
    """The front after one more turn: what all costs rose by, the new front, and for each place where it came from.

    Edits of equal cost are settled by letter order. Two different strings of edits for the same turns never
    begin one another, so a string's rank decides before the edits that follow it.
    """
    best = {}
    for place, cost in enumerate(front.costs):
        if cost is None:
            continue
        at = place
        for n, inserts in enumerate(("", "I", "II")):
            if n:
                at, cost = NEXT[at], cost + price.insert
            options = [("D", at, price.delete)]
            if fault not in ("blank", "duplicate"):
                extra = price.unfinished if fault == "truncated" else 0
                options.append(("R", NEXT[at], price.rerole + extra))
                if (at, initial) in FITS:
                    options.append(("K", FITS[at, initial], extra))
            for edit, to, more in options:
                found = (cost + more, front.ranks[place], inserts + edit, place)
                best[to] = min(best.get(to, found), found)
    least = min(b[0] for b in best.values())
    ranked = sorted(best, key=lambda to: best[to][1:3])
    costs = tuple(best[to][0] - least if to in best else None for to in range(4))
    back = bytes(best[to][3] * len(EDITS) + EDITS.index(best[to][2]) if to in best else 255 for to in range(4))
    return least, Front(costs, tuple(ranked.index(to) if to in best else 0 for to in range(4))), back


class Conversation:
    """One conversation as it streams past, and its repair once all turns were added."""

    def __init__(self, conv_id: str | None, price: Costs):
        self.conv_id, self.price = conv_id, price
        self.front, self.cost = Front(), 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.n, self.last, self.first_turn, self.last_turn, self.n_turns = 0, None, None, None, 0
        self.back, self.turns = SpooledTemporaryFile(SPOOL), SpooledTemporaryFile(SPOOL)

    def add(self, rows: list[tuple]) -> None:
        """Take the next ``(turn, numbered, role, text, fault)``."""
        back = []
        for turn, numbered, role, _, fault in rows:
            initial = role[:1]
            rose, self.front, came = advance(self.front, initial, fault, self.price)
            self.cost += rose
            back.append(came)
            if fault:
                self.faults[fault] += 1
            if self.last is not None and self.last + initial not in ("su", "ua", "au"):
                self.faults["illegal"] += 1
            self.last = initial
            if numbered and turn != self.last_turn:
                self.first_turn, self.last_turn, self.n_turns = turn if self.first_turn is None else self.first_turn, turn, self.n_turns + 1
        self.n += len(rows)
        self.back.write(b"".join(back))
        pickle.dump([r[2:4] for r in rows], self.turns)

    @property
    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0

    def finish(self) -> None:
        """Find the cheapest edits: ``edits`` holds a number of :data:`EDITS` for each turn, ``inserted`` what follows the last."""
        known = [(cost, place) for place, cost in enumerate(self.front.costs) if cost is not None]
        ends = [(cost + TO_END[place] * self.price.insert, self.front.ranks[place], TO_END[place], place) for cost, place in known]
        rest, _, self.inserted, place = min(ends)
        self.cost += rest
        self.edits = bytearray(self.n)
        for hi in range(self.n, 0, -CHUNK):
            lo = max(0, hi - CHUNK)
            self.back.seek(4 * lo)
            came = self.back.read(4 * (hi - lo))
            for i in range(hi - 1, lo - 1, -1):
                place, self.edits[i] = divmod(came[4 * (i - lo) + place], len(EDITS))
        self.back.close()

    def audit(self) -> str:
        return "".join(EDITS[e] for e in self.edits) + "I" * self.inserted

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """Role, text and edit of every turn that is left or new."""
        self.turns.seek(0)
        read, last = 0, ""
        fitting = lambda: "assistant" if last == "u" else "user"
        while read < self.n:
            rows = pickle.load(self.turns)
            for (role, text), edit in zip(rows, self.edits[read : read + len(rows)]):
                for letter in EDITS[edit]:
                    if letter == "D":
                        continue
                    turn = (role, text, "K") if letter == "K" else (fitting(), text if letter == "R" else "", letter)
                    last = turn[0][:1]
                    yield turn
            read += len(rows)
        self.turns.close()
        for _ in range(self.inserted):
            turn = (fitting(), "", "I")
            last = turn[0][:1]
            yield turn


def stream_conversations(batches: Iterator[pd.DataFrame], price: Costs) -> Iterator[Conversation]:
    """Every conversation of a sorted stream, once it is complete."""
    current = None
    for batch in batches:
        columns = [batch[c].tolist() for c in batch.columns]
        for conv_id, rows in groupby(zip(*columns), key=lambda r: r[0]):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    current.finish()
                    yield current
                current = Conversation(conv_id, price)
            current.add([r[1:] for r in rows])
    if current is not None:
        current.finish()
        yield current


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Turns dealt by conversation, in order, each with its first fault.

    Copies are numbered under the same dealing, so the rows are shuffled once.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    end = F.substring(F.rtrim(text, F.lit(SPACE)), -1, 1)
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(*ENDS), "truncated").otherwise("")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id").withColumn("copy", copy)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    return rows.sortWithinPartitions(*order).select(
        F.col("conv_id").cast("string").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("numbered"), "role", "text", fault.alias("fault")
    )


def repair_conversations(turns: DataFrame, price: Costs = Costs()) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id, place, role, text, edit``, places counted from 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in order, those without a number first,
    and rows with the same number by role and text. Blank turns and those whose role and text came before are deleted. A
    kept turn that does not end in a full stop, question or exclamation mark costs ``price.unfinished``. ``edit`` tells
    kept (K), re-roled (R) and inserted (I) turns apart. Of equally cheap repairs the first in letter order counts. Null
    texts are blank, and null or unknown roles fit nowhere. Conversations of which nothing is left have no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((c.conv_id, place, *turn) for c in stream_conversations(batches, price) for place, turn in enumerate(c.repaired()))
        while part := [*islice(rows, CHUNK)]:
            yield pd.DataFrame(part, columns=["conv_id", "place", "role", "text", "edit"])

    kind = turns.schema["conv_id"].dataType
    repaired = _sorted_turns(turns).mapInPandas(run, "conv_id string, place long, role string, text string, edit string")
    return repaired.withColumn("conv_id", F.col("conv_id").cast(kind))


def repair_report(turns: DataFrame, price: Costs = Costs()) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, the cheapest edits, their cost, and a digest of what they leave.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns by their first fault, and
    ``illegal`` neighbouring turns whose roles cannot follow each other. ``audit`` has a letter for each edit in order,
    and ``repaired_sha256`` is that of ``role:text`` lines. See :func:`repair_conversations` for the rules.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def summary(c: Conversation) -> tuple:
        digest = hashlib.sha256()
        for k, (role, text, _) in enumerate(c.repaired()):
            digest.update(f"{chr(10) if k else ''}{role}:{text}".encode())
        return c.conv_id, c.gaps, *c.faults.values(), c.cost, c.audit(), digest.hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reports = map(summary, stream_conversations(batches, price))
        for first in reports:
            yield pd.DataFrame([*chain([first], islice(reports, 255))], columns=names)

    kind = turns.schema["conv_id"].dataType
    longs = ", ".join(f"{n} long" for n in names[1:7])
    return _sorted_turns(turns).mapInPandas(run, f"conv_id string, {longs}, audit string, repaired_sha256 string").withColumn("conv_id", F.col("conv_id").cast(kind))
