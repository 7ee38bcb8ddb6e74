"""Repair of chat conversations whose turns were lost, repeated, cut short or given a wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn.  Edits make it so: a turn is kept, gets another role or is deleted, and an empty one can be
inserted.  The cheapest edits are wanted; of equally cheap ones those whose letters come first.

Turns are read once, in order.  For every state that a repaired conversation can be in, only the best
edits so far survive; they form a tree of back pointers.  Once all survivors share their first edits,
these are final and leave the tree, so only what is still open is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
BATCH_ROWS = 1000

# States by what the repaired conversation ends with, and the role that has to come next.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: (USER, "user"), SYSTEM: (USER, "user"), ASSISTANT: (USER, "user"), USER: (ASSISTANT, "assistant")}
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
# A state is hopeless if another one is cheaper by more than what makes up for the difference.
MAKES_UP = {
    (EMPTY, ASSISTANT): DELETE_COST, (EMPTY, USER): DELETE_COST + INSERT_COST,
    (SYSTEM, ASSISTANT): 0, (SYSTEM, USER): INSERT_COST,
    (USER, ASSISTANT): INSERT_COST, (ASSISTANT, USER): INSERT_COST,
}

EDITS = "conv_id bigint, step bigint, edit string, cost int, turn bigint, old_role string, fault string, role string, text string"
REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


@dataclass(eq=False, slots=True)
class Edit:
    """A node of the tree: an edit, what led to it, and the edits that build on it."""

    parent: Edit | None
    letter: str = ""
    cost: int = 0
    role: str | None = None
    turn: dict | None = None
    held: bool = False
    children: set = field(default_factory=set)

    def then(self, *edit) -> Edit:
        child = Edit(self, *edit)
        self.children.add(child)
        return child


def drop(edit: Edit) -> None:
    """Takes an edit that nothing builds on out of the tree, and those before it that served it alone."""
    while edit.parent and not edit.held and not edit.children:
        edit.parent.children.discard(edit)
        edit = edit.parent


def best(options: list[tuple]) -> dict[int, tuple]:
    """For each state the cheapest option ``(state, cost, order, ...)``, and the first of these in order."""
    chosen: dict[int, tuple] = {}
    for option in options:
        other = chosen.get(option[0])
        if other is None or option[1:3] < other[1:3]:
            chosen[option[0]] = option
    return {s: o for s, o in chosen.items() if not any(o[1] > chosen[t][1] + MAKES_UP.get((s, t), 1 << 60) for t in chosen)}


def repaired(turns: Iterator[dict]) -> Iterator[Edit]:
    """The edits of one conversation, each as soon as no later turn can change it."""
    root = Edit(None, held=True)
    # State: (cost, the edits' place in the order of all survivors, last edit).  Two survivors differ
    # in an edit before their ends, so their order stays as it is whatever follows.
    alive = {EMPTY: (0, 0, root)}
    for turn in turns:
        options = []
        extra = TRUNCATED_COST if turn["fault"] == "truncated" else 0
        for state, (cost, place, _) in alive.items():
            options.append((state, cost + DELETE_COST, (place, DELETE), state, None))
            if turn["fault"] in ("blank", "duplicate"):
                continue
            for before, at, paid in (("", state, cost), (INSERT, NEXT[state][0], cost + INSERT_COST)):
                kept = KEPT.get((at, (turn["role"] or "")[:1]))
                if kept is not None:
                    options.append((kept, paid + extra, (place, before + KEEP), state, turn["role"]))
                after, role = NEXT[at]
                options.append((after, paid + REROLE_COST + extra, (place, before + REROLE), state, role))
        chosen = best(options)
        places = {order: i for i, order in enumerate(sorted(o[2] for o in chosen.values()))}
        following = {}
        for state, cost, order, source, role in chosen.values():
            _, _, last = alive[source]
            letters = order[1]
            if letters[0] == INSERT:
                last = last.then(INSERT, INSERT_COST, NEXT[source][1])
            own = cost - alive[source][0] - INSERT_COST * (len(letters) - 1)
            last = last.then(letters[-1], own, role, turn)
            last.held = True
            following[state] = (cost, places[order], last)
        for _, _, last in alive.values():
            last.held = False
            drop(last)
        alive = following
        while len(root.children) == 1 and not root.held:
            (root,) = root.children
            root.parent = None
            yield root
    ends = [(c + (INSERT_COST if s == USER else 0), p, s, e) for s, (c, p, e) in alive.items() if s != SYSTEM]
    _, _, state, last = min(ends, key=itemgetter(0, 1))
    if state == USER:
        last = last.then(INSERT, INSERT_COST, NEXT[USER][1])
    rest = []
    while last is not root:
        rest.append(last)
        last = last.parent
    yield from reversed(rest)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def batches_of(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches with the columns of a schema text."""
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    while held := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(zip(*held), kinds)], list(names))


def edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of sorted conversations, one after the other."""

    def rows() -> Iterator[tuple]:
        for conv_id, turns in groupby(rows_of(batches), itemgetter("conv_id")):
            for step, edit in enumerate(repaired(turns)):
                old = edit.turn or {"turn": None, "role": None, "fault": None, "text": ""}
                text = None if edit.letter == DELETE else old["text"] or ""
                yield conv_id, step, edit.letter, edit.cost, old["turn"], old["role"], old["fault"], edit.role, text

    return batches_of(rows(), EDITS)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, in order, with the repaired turns.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Its turns are taken by ``turn``,
    nulls first; those with the same one by role and text.  A turn's ``fault`` is ``blank`` (no text; it
    has to go), ``duplicate`` (an earlier one has the same role and text; it has to go) or ``truncated``
    (its text doesn't end with a full stop, exclamation or question mark; keeping it costs 1).

    Each row is one ``edit`` (``K`` keep, ``R`` other role, ``D`` delete, ``I`` insert) with its ``cost``;
    ``step`` counts them.  ``role`` and ``text`` are those of the repaired turn, null for a deleted one;
    ``old_role`` is null for an inserted one.  A null role or text counts as empty.

    The rows of a conversation are sorted in one task, as their order matters, but are not held there.
    """
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    same = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy("turn")
    rows = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")
    numbered = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    fault = (
        F.when(text == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    ordered = numbered.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    return ordered.drop("copy").mapInArrow(edit_rows, EDITS)


def report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conv_id, edits in groupby(rows_of(batches), itemgetter("conv_id")):
            faults, audit, digest = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], hashlib.sha256()
            first = turn = before = None
            distinct = illegal = cost = written = 0
            for edit in edits:
                audit.append(edit["edit"])
                cost += edit["cost"]
                if edit["edit"] != INSERT:
                    if edit["fault"]:
                        faults[edit["fault"]] += 1
                    initial = (edit["old_role"] or "")[:1]
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    if edit["turn"] is not None and edit["turn"] != turn:
                        turn, distinct = edit["turn"], distinct + 1
                        first = turn if first is None else first
                if edit["edit"] != DELETE:
                    digest.update(f"{'\n' if written else ''}{edit['role']}:{edit['text']}".encode())
                    written += 1
            gaps = turn - first + 1 - distinct if distinct else 0
            yield conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    return batches_of(rows(), REPORT)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation with turns: what was wrong with it and what its repair costs.

    ``edits`` comes straight from ``repair_conversations``, whose order it needs.  ``gaps`` counts the
    missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the faults and ``illegal`` the
    neighbours whose roles cannot follow each other.  ``audit`` holds the letters of all edits and
    ``repaired_sha256`` the digest of the repaired turns, one ``role:text`` a line.
    """
    return edits.mapInArrow(report_rows, REPORT)
