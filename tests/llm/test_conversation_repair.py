"""Conversation repair against a search over whole repairs, on made-up chat turns."""

import hashlib
import heapq
import random

import pytest

from custlens.llm import conversation_repair as cr

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, block STRING"


def cheapest(rows):
    """Cost, audit and lines of the best repair; rows are (role, text, must go, truncated)."""
    todo, seen = [(0, "", (), 0, "")], set()
    while True:
        cost, audit, lines, i, said = heapq.heappop(todo)
        if i == len(rows) and said in ("", "a"):
            return cost, audit, "\n".join(lines)
        if (i, said) in seen:
            continue
        seen.add((i, said))
        then, name = ("a", "assistant") if said == "u" else ("u", "user")
        heapq.heappush(todo, (cost + 5, audit + "I", (*lines, f"{name}:"), i, then))
        if i < len(rows):
            role, text, gone, cut = rows[i]
            heapq.heappush(todo, (cost + 2, audit + "D", lines, i + 1, said))
            if not gone:
                heapq.heappush(todo, (cost + 1 + 5 * cut, audit + "R", (*lines, f"{name}:{text}"), i + 1, then))
                if role[:1] == then or (role[:1] == "s" and not said):
                    heapq.heappush(todo, (cost + 5 * cut, audit + "K", (*lines, f"{role}:{text}"), i + 1, role[:1]))


def expected(turns):
    """What the summary of one conversation should say."""
    filled = [(t, *(" " if value is None else value for value in rest)) for t, *rest in turns]
    turns = sorted(filled, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    rows, seen = [], set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        rows.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    known = {t for t, *_ in turns if t is not None}
    cost, audit, text = cheapest(rows)
    return faults | {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(text.encode()).hexdigest(),
    }


@pytest.mark.parametrize("block_turns", [64, 4])
def test_repairs_are_the_cheapest(spark, monkeypatch, block_turns):
    monkeypatch.setattr(cr, "BLOCK_TURNS", block_turns)
    rng = random.Random(block_turns)
    pick = lambda: (
        rng.choice([None, *range(6)]),
        rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
        rng.choice(["Yes.", "No!", "Why?", "and then", " ", "", None, f"Word {rng.random()}.", "ok. \n"]),
    )
    talks = {i: [pick() for _ in range(rng.randint(1, 9))] for i in range(150)}
    talks[150] = [(k, rng.choice(["user", "assistant", "system"]), f"Line {k}{rng.choice('..,')}") for k in range(90)]
    rows = [(i, *turn, "own column") for i, turns in talks.items() for turn in turns]
    out = cr.summarize_repairs(cr.repair_turns(spark.createDataFrame(rows, TURNS))).collect()
    got = {r.conv_id: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in out}
    assert got == {i: expected(turns) for i, turns in talks.items()}


def test_repaired_turns_alternate(spark):
    said = ["Be kind.", "Hello!", "Hello!", "Hi.", "Bye."]
    roles = ["system", "user", "user", "assistant", "user"]
    rows = [(1, i, role, text, None) for i, (role, text) in enumerate(zip(roles, said))]
    out = cr.repair_turns(spark.createDataFrame(rows, TURNS)).orderBy("block", "position").collect()
    assert [(r.edit, r.role, r.text) for r in out] == [
        ("keep", "system", "Be kind."), ("keep", "user", "Hello!"), ("delete", "user", "Hello!"),
        ("keep", "assistant", "Hi."), ("delete", "user", "Bye."),
    ]


def test_no_conversations(spark):
    assert cr.summarize_repairs(cr.repair_turns(spark.createDataFrame([], TURNS))).count() == 0
