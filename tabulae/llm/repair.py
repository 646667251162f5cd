"""Least repairs that give a conversation the structure chat training needs.

A sound conversation is empty, or an optional system turn and then turns of user and
assistant in pairs.  Turns can be kept, given another role or deleted, and empty
ones inserted, each at a cost.  The cheapest edits are found from the end of a
conversation to its start: a vector holds the least cost of all that follows, by
what came before.  Vectors are stored only at checkpoints, about the square root of the
length apart, and those between are worked out again on the way forward, which
picks the edits.

Each conversation is read twice in order, first one byte a turn, then with its texts, so
a task holds no texts but the one at hand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import inf, isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"  # in the order in which equally cheap edits are chosen
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# What the turns before can have ended with, and what each role may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_FOLLOWS = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
_PAIRS = ("su", "ua", "au")
_NEXT = (USER, USER, ASSISTANT, USER)  # the role that an inserted turn takes, or one given another role

Costs = tuple[float, float, float, float]
# A turn as one byte: 0 if it must go, else twice its role (0 if no known one) plus 1, plus 1 if truncated.
_GONE = 0


def _code(role: str, fault: str | None) -> int:
    return _GONE if fault in (BLANK, DUPLICATE) else 2 * _INITIALS.get(role[:1], 0) + 1 + (fault == TRUNCATED)


def _choices(code: int) -> tuple[tuple[tuple[str, int, int], ...], ...]:
    """By what came before: the edits open to a turn, each with its cost and what then came last."""
    role, late = divmod(code - 1, 2)
    out = []
    for before in range(4):
        edits = [(DELETE, COSTS[DELETE], before)]
        if code != _GONE:
            if role and before in _FOLLOWS[role]:
                edits.append((KEEP, COSTS[KEEP] + late * TRUNCATED_COST, role))
            edits.append((REROLE, COSTS[REROLE] + late * TRUNCATED_COST, _NEXT[before]))
        out.append(tuple(edits))
    return tuple(out)


_CHOICES = tuple(_choices(code) for code in range(2 * ASSISTANT + 3))


def _with_inserts(costs: Iterable[float]) -> Costs:
    """The least costs if turns may be inserted first."""
    start, system, user, assistant = costs
    user, assistant = min(user, COSTS[INSERT] + assistant), min(assistant, COSTS[INSERT] + user)
    return min(start, COSTS[INSERT] + user), min(system, COSTS[INSERT] + user), user, assistant


_END = _with_inserts((0, inf, inf, 0))


def _before(code: int, after: Costs) -> Costs:
    """The costs before a turn, from those after it."""
    return _with_inserts(min(cost + after[last] for _, cost, last in edits) for edits in _CHOICES[code])


def cheapest_edits(codes: bytes) -> Iterator[tuple[str, int]]:
    """The edits of least total cost, and of these the first in ASCII order, with the role that each turn then has."""
    step = isqrt(len(codes)) + 1
    stored, costs = [], _END
    for at in range(len(codes), -1, -1):
        if at < len(codes):
            costs = _before(codes[at], costs)
        if at % step == 0:
            stored.append(costs)
    state = START
    for lo in range(0, len(codes) + 1, step):
        here = stored.pop()  # the costs before turn `lo`
        block = codes[lo : lo + step]
        costs = [stored[-1] if stored else _END]
        for code in reversed(block):
            costs.append(_before(code, costs[-1]))
        assert costs[-1] == here
        for code in block:
            left, after = costs.pop(), costs[-1]
            while True:
                edit, last = next(
                    (edit, last)
                    for edit, cost, last in sorted([*_CHOICES[code][state], (INSERT, COSTS[INSERT], _NEXT[state])])
                    if left[state] == cost + (left if edit == INSERT else after)[last]
                )
                state = last
                yield edit, state
                if edit != INSERT:
                    break
    while _END[state]:
        state = _NEXT[state]
        yield INSERT, state


def _ordered(turns: DataFrame) -> DataFrame:
    """Each turn with its place and first fault, twice: all turns of a conversation without and then with their texts."""
    text = F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    conversation = Window.partitionBy("conv_id")
    placed = turns.repartition("conv_id").withColumn("place", F.row_number().over(conversation.orderBy("turn", "role", "text")))
    said = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = F.when(last == "", BLANK).when(said > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    twice = F.explode(F.array(F.lit(None).cast("string"), F.col("text"))).alias("text")
    return (
        placed.withColumn("fault", fault)
        .select("conv_id", "place", "turn", "role", "fault", twice)
        .sortWithinPartitions("conv_id", F.col("text").isNotNull(), "place")
    )


_EDIT_SCHEMA = "conv_id long, place long, edit string, turn long, old_role string, role string, text string, fault string, cost long"
_REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _edit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        passes = groupby(turns, key=lambda row: row[5] is not None)
        edits = cheapest_edits(bytes(_code(role, fault) for _, _, _, role, fault, _ in next(passes)[1]))
        place = 0
        for _, _, turn, old_role, fault, text in next(passes)[1]:
            for edit, state in edits:
                place += 1
                if edit == INSERT:
                    yield conv_id, place, edit, None, None, ROLES[state], "", None, COSTS[INSERT]
                    continue
                late = edit != DELETE and fault == TRUNCATED
                role = {DELETE: None, KEEP: old_role}.get(edit, ROLES.get(state))
                yield conv_id, place, edit, turn, old_role, role, text, fault, COSTS[edit] + late * TRUNCATED_COST
                break
        for place, (edit, state) in enumerate(edits, place + 1):
            yield conv_id, place, edit, None, None, ROLES[state], "", None, COSTS[edit]


def _report(conv_id: int, edits: Iterable[tuple]) -> tuple:
    """What was wrong with a conversation and what its repair came to."""
    faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
    audit, digest, turns, first, previous, initial = bytearray(), hashlib.sha256(), 0, None, None, None
    illegal = cost = 0
    line_break = b""
    for _, _, edit, turn, old_role, role, text, fault, price in edits:
        audit += edit.encode()
        cost += price
        if fault:
            faults[fault] += 1
        if edit != INSERT:
            illegal += initial is not None and initial + old_role[:1] not in _PAIRS
            initial = old_role[:1]
            if turn is not None and turn != previous:
                first, previous, turns = turn if first is None else first, turn, turns + 1
        if edit != DELETE:
            digest.update(line_break + f"{role}:{text}".encode())
            line_break = b"\n"
    gaps = previous - first + 1 - turns if turns else 0
    return conv_id, gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``size`` characters of text."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 64 + sum(len(value) for value in row if isinstance(value, str))
        if chars >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


BATCH_CHARS = 4_000_000


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that make each conversation sound, one row each, in the order of ``place``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns follow by ``turn``
    (nulls first), then role and text.  A turn's first fault counts: ``blank``,
    ``duplicate`` (role and text stand earlier in the conversation), ``truncated`` (doesn't
    end with a full stop, exclamation or question mark).  Blank and duplicate turns are
    always deleted.  Roles count by their first letter.

    Returns the edit (K keep, R another role, D delete, I insert), the turn with its old
    and new ``role`` (null if deleted, or if inserted), its text, fault and cost.  A null
    text is blank, a null role is none of the known ones, and turns without ``conv_id``
    are one conversation.
    """
    return _ordered(turns).mapInArrow(lambda batches: _in_batches(_edit_rows(batches), _arrow(_EDIT_SCHEMA), BATCH_CHARS), _EDIT_SCHEMA)


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, and a digest of what `repair_turns` makes of it.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the
    neighbours whose roles can't follow each other.  ``audit`` has the letters of the
    edits, and the digest covers the repaired turns as lines of ``role:text``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports = (_report(conv_id, edits) for conv_id, edits in groupby(_edit_rows(batches), key=itemgetter(0)))
        return _in_batches(reports, _arrow(_REPORT_SCHEMA), BATCH_CHARS)

    return _ordered(turns).mapInArrow(run, _REPORT_SCHEMA)
