"""Conversation repair: the cheapest edits that make a conversation's roles alternate.

A sound conversation is an optional system turn, then user and assistant in
turn, ending with the assistant; an empty one is sound too.  Edits and costs:

======  ===================================================  ====
letter  edit                                                 cost
======  ===================================================  ====
K       keep the turn                                        0
R       give it to the user or the assistant instead         2
D       delete it (a must for blank turns and repeats)       3
I       insert an empty turn of the user or the assistant    2
======  ===================================================  ====

A truncated turn that stays costs 1 more.  Of equally cheap edits, those whose
letters sort first are taken.

Two passes stream the sorted turns through pandas.  Each holds one Arrow batch
and four numbers, however long a conversation is.  The first pass runs from the
last turn to the first.  For each of four places in the pattern it knows the
cost of what follows, and it adds the best edit from each place to the turn as
one small number.  The second pass runs forwards and follows these numbers.
They travel with the turns through the shuffle, so nothing is kept in memory or
in files of a worker.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1

_WHITE = " \t\n\x0b\x0c\r"

# Places in the pattern: before anything, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the place after the one turn that may follow, a system turn aside
_TO_END = (0, 2 * INSERT_COST, INSERT_COST, 0)  # cost of the inserts that close the pattern
_EDITS = tuple(sorted(inserts + last for inserts in ("", "I", "II") for last in "DKR"))
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_NOBODY = object()


def _after(place: int, edits: str, initial: str) -> int | None:
    """The place that ``edits`` lead to, or None where the pattern forbids them."""
    for edit in edits:
        if edit == "K":
            follows = initial == "s" and place == _START or initial == ("a" if place == _USER else "u")
            if not follows:
                return None
            place = _SYSTEM if initial == "s" else _NEXT[place]
        elif edit != "D":
            place = _NEXT[place]
    return place


@lru_cache(maxsize=None)
def _step(initial: str, fault: str, follow: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs from each place with one more turn in front, and the best edits from each place, four bits each.

    Costs are taken off their minimum, so few different ones occur and most calls are looked up.
    """
    costs, packed = [], 0
    for place in range(4):
        best = None
        for number, edits in enumerate(_EDITS):  # in order of their letters: the first of equal cost stays
            then = _after(place, edits, initial)
            if then is None or (fault in (BLANK, DUPLICATE) and edits[-1] != "D"):
                continue
            last = {"D": DELETE_COST, "K": 0, "R": REROLE_COST}[edits[-1]]
            last += TRUNCATED_COST if fault == TRUNCATED and edits[-1] != "D" else 0
            cost = follow[then] + last + INSERT_COST * (len(edits) - 1)
            if best is None or cost < best[0]:
                best = cost, number
        costs.append(best[0])
        packed |= best[1] << 4 * place
    least = min(costs)
    return tuple(c - least for c in costs), packed


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the best edits from each place; turns come last to first."""
    conversation, follow = _NOBODY, _TO_END
    for batch in batches:
        best = np.empty(len(batch), np.int32)
        for i, (conv, role, fault) in enumerate(zip(batch["conv"], batch["role"], batch["fault"])):
            if conv != conversation:
                conversation, follow = conv, _TO_END
            follow, best[i] = _step(role[:1], fault, follow)
        yield batch.assign(best=best)


_EDIT_COLUMNS = ("conv", "place", "edit", "fault", "turn", "old_role", "role", "text")


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the best edits; turns come first to last."""
    conversation, place, number, rows = _NOBODY, _START, 0, []

    def add(edit: str, fault: str | None, turn: str | None, old: str | None, text: str) -> None:
        nonlocal place, number
        initial = (old or "")[:1]
        place = _after(place, edit, initial)
        role = {"K": old, "D": None}.get(edit, _ROLES.get(place))
        rows.append((conversation, number, edit, fault, turn, old, role, text))
        number += 1

    def close() -> None:
        while conversation is not _NOBODY and _TO_END[place]:
            add("I", None, None, None, "")

    for batch in batches:
        for conv, turn, role, text, fault, best in zip(*(batch[c] for c in ("conv", "turn", "role", "text", "fault", "best"))):
            if conv != conversation:
                close()
                conversation, place, number = conv, _START, 0
            *inserts, last = _EDITS[best >> 4 * place & 15]
            for edit in inserts:
                add(edit, None, None, None, "")
            add(last, fault or None, turn, role, text)
        yield pd.DataFrame(rows, columns=_EDIT_COLUMNS)
        rows = []
    close()
    yield pd.DataFrame(rows, columns=_EDIT_COLUMNS)


def _with_faults(turns: DataFrame) -> DataFrame:
    """``conv``, ``turn``, ``role``, ``text`` and the first ``fault`` of each turn, one conversation in one partition."""
    rows = turns.select(
        F.col("conv_id").cast("string").alias("conv"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv")
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn")) > 1
    last = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    return rows.withColumn("fault", F.when(last == "", BLANK).when(seen, DUPLICATE)
                           .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(""))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits of every conversation, in order; those but ``D`` are its repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are in order of ``turn`` (null first), then role and text.
    Roles count by their first letter.  A null role or text counts as empty: such
    a role is no role, and such a text is blank.  A row that repeats an earlier
    role and text of its conversation is a duplicate.  Rows without a
    ``conv_id`` form one conversation.

    Returns ``conv_id``, ``place`` (from 0), ``edit``, ``fault`` (``blank``,
    ``duplicate``, ``truncated`` or null), ``turn``, ``old_role``, ``role`` (null
    if deleted) and ``text``.  Rows of a conversation stay together and in order
    within a partition.
    """
    conv_type, turn_type = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    fields = "conv string, turn string, role string, text string, fault string"
    down = [F.col("conv"), *(F.col(c).desc() for c in ("turn", "role", "text"))]
    # Turn numbers pass through pandas as text, which keeps nulls apart from large numbers.
    last_first = _with_faults(turns).sortWithinPartitions(*down).withColumn("turn", F.col("turn").cast("string"))
    chosen = last_first.mapInPandas(_choose, f"{fields}, best int").withColumn("number", F.col("turn").cast(turn_type))
    in_order = chosen.repartition("conv").sortWithinPartitions("conv", "number", "role", "text").drop("number")
    edits = in_order.mapInPandas(_apply, "conv string, place long, edit string, fault string, turn string, old_role string, "
                                         "role string, text string")
    return edits.select(F.col("conv").cast(conv_type).alias("conv_id"), "place", "edit", "fault",
                        F.col("turn").cast(turn_type).alias("turn"), "old_role", "role", "text")


class _Report:
    """What one conversation's edits add up to, fed one edit at a time."""

    def __init__(self, conv: str | None):
        self.conv, self.audit, self.cost, self.illegal = conv, [], 0, 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns, self.digest, self.parted = 0, hashlib.sha256(), ""

    def add(self, edit: str, fault: str | None, turn: str | None, old_role: str | None, role: str | None, text: str) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}[edit]
        if fault is not None:
            self.faults[fault] += 1
            self.cost += TRUNCATED_COST if fault == TRUNCATED and edit != "D" else 0
        if edit != "I":
            initial = old_role[:1]
            self.illegal += self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au")
            self.last_initial = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        if edit != "D":
            self.digest.update(f"{self.parted}{role}:{text}".encode())
            self.parted = "\n"

    def row(self) -> tuple:
        gaps = int(self.last_turn) - int(self.first_turn) + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


_REPORT_COLUMNS = ("conv", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256")


def _sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    report = None
    for batch in batches:
        done = []
        for conv, *edit in zip(*(batch[c] for c in ("conv", "edit", "fault", "turn", "old_role", "role", "text"))):
            if report is None or conv != report.conv:
                done += [report.row()] if report else []
                report = _Report(conv)
            report.add(*edit)
        yield pd.DataFrame(done, columns=_REPORT_COLUMNS)
    if report:
        yield pd.DataFrame([report.row()], columns=_REPORT_COLUMNS)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation in the result of :func:`repair_conversations`, which must come here as it is.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count faults; ``illegal`` counts
    neighbours whose roles cannot follow each other; ``cost`` and ``audit`` are the
    price and the letters of the edits; ``repaired_sha256`` digests the repaired
    conversation, a line ``role:text`` for each turn.
    """
    conv_type = edits.schema["conv_id"].dataType.simpleString()
    plain = edits.select(F.col("conv_id").cast("string").alias("conv"), "edit", "fault",
                         F.col("turn").cast("string").alias("turn"), "old_role", "role", "text")
    report = plain.mapInPandas(_sum_up, "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                        "cost long, audit string, repaired_sha256 string")
    return report.select(F.col("conv").cast(conv_type).alias("conv_id"), *_REPORT_COLUMNS[1:])
