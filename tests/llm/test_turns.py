"""Conversation repair against every possible way to edit small conversations."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby, product

from pyspark.sql import functions as F

from dealsmith.llm.turns import repair_conversations, repair_report, repaired

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def by_trying_all(turns: list[dict]) -> tuple[int, str]:
    """The least ``(cost, letters)`` of all edits with at most one insert in each gap."""
    best = None
    for inserts in product(("", "u", "a"), repeat=len(turns) + 1):
        for edits in product("DKua", repeat=len(turns)):
            cost, letters, roles = 0, "", ""
            for gap, edit, turn in zip(inserts, [*edits, None], [*turns, None]):
                if gap:
                    cost, letters, roles = cost + 2, letters + "I", roles + gap
                if edit is None:
                    break
                gone = turn["fault"] in ("blank", "duplicate")
                cost += {"D": 3, "K": 0}.get(edit, 2) + (edit != "D") * (turn["fault"] == "truncated") + (edit != "D" and gone) * 1000
                letters += edit if edit in "DK" else "R"
                roles += {"D": "", "K": turn["role"][:1]}.get(edit, edit)
            if SOUND.fullmatch(roles) and (best is None or (cost, letters) < best):
                best = cost, letters
    return best


def test_edits_are_the_cheapest_and_first_of_all():
    chance = random.Random(5)
    for _ in range(250):
        # Turns made up for the test.
        turns = [{"role": chance.choice(["system", "user", "user", "assistant", "tool"]), "turn": i, "text": "x",
                  "fault": chance.choice([None, None, None, "blank", "truncated"])} for i in range(chance.randint(0, 4))]
        edits = list(repaired(iter(turns)))
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == by_trying_all(turns), turns


def test_edits_come_as_soon_as_they_are_final():
    read = []

    def turns():
        for i in range(10_000):
            read.append(i)
            yield {"role": ("user", "assistant")[i % 2], "turn": i, "text": "x", "fault": None}

    for number, _ in enumerate(repaired(turns())):
        assert len(read) - number < 10


def test_faults_order_and_odd_rows(spark):
    # Chats made up for the test.
    rows = [
        (1, 2, "assistant", "Yes."), (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"),
        (1, 5, "user", "and then"), (1, 6, "assistant", " \n"), (2, None, None, None), (2, None, "user", None),
        (3, 0, "user", "Same."), (3, 9, "assistant", "Same."), (None, 1, "tool", "No id!"), (4, 0, "user", "😀 long. " * 50_000),
    ]
    table = spark.createDataFrame(rows, SCHEMA).select("*", F.lit("x").alias("fault"), F.lit(1).alias("copy"), F.lit(2).alias("edit"))
    edits = repair_conversations(table)
    got = {r.conv_id: r for r in repair_report(edits).collect()}
    # Deleting the unfinished question costs as much as keeping and answering it, and comes first.
    one = "system:Be kind.\nuser:Hello?\nassistant:Yes."
    assert got[1][1:] == (2, 1, 1, 1, 1, 9, "KKDKDD", hashlib.sha256(one.encode()).hexdigest())
    assert got[2][1:] == (0, 2, 0, 0, 1, 6, "DD", hashlib.sha256().hexdigest())
    assert got[3][1:8] == (8, 0, 0, 0, 0, 0, "KK") and got[None].audit == "D" and got[4].audit == "KI"
    turns = sorted((r for r in edits.collect() if r.conv_id == 1 and r.edit != "D"), key=lambda r: r.step)
    assert [(r.role, r.text) for r in turns] == [tuple(t.split(":", 1)) for t in one.split("\n")]
    assert repair_report(repair_conversations(table.limit(0))).count() == 0
