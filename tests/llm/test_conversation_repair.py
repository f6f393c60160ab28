"""Faults and repairs of conversations against a plain search over all edits.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from factorlens.llm import conversation_repair
from factorlens.llm.conversation_repair import checked_turns, repair_plan, repaired_turns
from factorlens.llm.jobs import conversation_report

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault int"
TEXTS = ["Yes.", "No!", "Why? \n", "and then", " \t", "", None, "Ünd? ", "fine..."]
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", "", None]


def conversations() -> list[tuple[int, int | None, str | None, str | None]]:
    draw = random.Random(5)
    rows = []
    for conversation in range(150):
        for turn in range(draw.randrange(1, 9)):
            number = None if draw.random() < 0.05 else turn + (draw.random() < 0.1)
            rows.append((conversation, number, draw.choice(ROLES), draw.choice(TEXTS[:4] if turn % 2 else TEXTS)))
    good = [(200, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(700)]
    return rows + good + rows[:3]


def faults(turns):
    found, seen = [], set()
    for role, text in turns:
        written = re.sub(r"[\x20\x09-\x0D]", "", text)
        repeated = (role, text) in seen
        found.append("blank" if not written else "duplicate" if repeated else "" if written[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns, found):
    """The cheapest edits, tried in the order of their costs and letters."""
    tries, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, place, last, kept = heapq.heappop(tries)
        if place == len(turns) and last in ("", "a"):
            return cost, audit, list(kept)
        if (place, last) in done:
            continue
        done.add((place, last))
        due = {"u": "user"} if last != "u" else {"a": "assistant"}
        for letter, role in due.items():
            heapq.heappush(tries, (cost + 3, audit + "I", place, letter, (*kept, (role, ""))))
        if place == len(turns):
            continue
        role, text = turns[place]
        heapq.heappush(tries, (cost + 4, audit + "D", place + 1, last, kept))
        if found[place] in ("blank", "duplicate"):
            continue
        more = 3 if found[place] == "truncated" else 0
        for letter, other in due.items():
            heapq.heappush(tries, (cost + 3 + more, audit + "R", place + 1, letter, (*kept, (other, text))))
        if role[:1] in due or (role[:1] == "s" and last == ""):
            heapq.heappush(tries, (cost + more, audit + "K", place + 1, role[:1], (*kept, (role, text))))


def expected(rows):
    result = {}
    for conversation in {row[0] for row in rows}:
        own = sorted(
            (turn is not None, turn or 0, " " if role is None else role, " " if text is None else text)
            for i, turn, role, text in rows
            if i == conversation
        )
        turns, numbers = [row[2:] for row in own], [row[1] for row in own if row[0]]
        found = faults(turns)
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        cost, audit, kept = cheapest(turns, found)
        counts = tuple(found.count(fault) for fault in ("blank", "duplicate", "truncated"))
        result[conversation] = ((gaps, *counts, illegal, cost, audit), kept)
    return result


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*row, "p", 1) for row in conversations()], SCHEMA).repartition(6).cache()


@pytest.mark.parametrize("stretch", [3, 4096])
def test_repairs(turns, monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    checked = checked_turns(turns).cache()
    plan = repair_plan(checked).cache()
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    wanted = expected(conversations())
    assert {row["conv_id"]: tuple(row[c] for c in columns) for row in plan.collect()} == {i: x[0] for i, x in wanted.items()}
    kept = {i: [] for i in wanted}
    for row in repaired_turns(checked, plan).orderBy("conv_id", "place").collect():
        kept[row["conv_id"]].append((row["role"], row["text"]))
    assert kept == {i: x[1] for i, x in wanted.items()}


def test_report_has_conversations_without_turns(spark, turns):
    ids = spark.createDataFrame([(200,), (999,), (999,)], "conv_id long")
    found = {row["conv_id"]: row for row in conversation_report(turns, ids).collect()}
    text = "\n".join(f"{('user', 'assistant')[turn % 2]}:Turn {turn}." for turn in range(700))
    assert tuple(found[200])[1:] == (0, 0, 0, 0, 0, 0, "K" * 700, hashlib.sha256(text.encode()).hexdigest())
    assert tuple(found[999])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert len(found) == 2
    assert conversation_report(turns.where("false"), ids.where("false")).count() == 0
