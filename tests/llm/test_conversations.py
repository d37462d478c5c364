"""Conversation repair against a plain search over all edits."""

import hashlib
import random
import re

import pytest

from fleetlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def best_repair(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """(cost, audit, lines) by a table over suffixes; a row is (role, text, fault)."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    best = {state: (0, "", []) if state in ("", "a") else (10 ** 9, "", []) for state in after}

    def with_inserts(best):
        for _ in range(3):
            for state, new in after.items():
                cost, audit, lines = best[new]
                best[state] = min(best[state], (cost + 2, "I" + audit, [names[new] + ":", *lines]), key=lambda b: b[:2])
        return best

    best = with_inserts(best)
    for role, text, fault in reversed(rows):
        now = {}
        for state, new in after.items():
            cost, audit, lines = best[state]
            ways = [(cost + 3, "D" + audit, lines)]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                initial = role[:1]
                if initial == new or (initial, state) == ("s", ""):
                    cost, audit, lines = best[initial]
                    ways.append((cost + extra, "K" + audit, [f"{role}:{text}", *lines]))
                cost, audit, lines = best[new]
                ways.append((cost + 2 + extra, "R" + audit, [f"{names[new]}:{text}", *lines]))
            now[state] = min(ways, key=lambda b: b[:2])
        best = with_inserts(now)
    return best[""]


def expected(rows: list[tuple]) -> tuple:
    """The report row of one conversation whose rows are in order."""
    turns = {r[1] for r in rows} - {None}
    seen, coded = set(), []
    for _, _, role, text, _ in rows:
        role, text = " " if role is None else role, " " if text is None else text
        left = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not left else "duplicate" if (role, text) in seen
                 else "truncated" if left[-1] not in ".!?" else None)
        seen.add((role, text))
        coded.append((role, text, fault))
    faults = [c[2] for c in coded]
    pairs = [(a[0] or " ")[0] + (b[0] or " ")[0] for a, b in zip(coded, coded[1:])]
    cost, audit, lines = best_repair(coded)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def made_up_conversations(seed: int, count: int, longest: int) -> dict:
    """Conversations made up for the test, with every kind of damage."""
    rng = random.Random(seed)
    out = {}
    for conv_id in [None, *range(count)]:
        rows = []
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = rng.choice([f"Well {turn}.", f"Why {turn}? \n", "Again!", f"cut off {turn}", " \t", "", None, "Ünd so?"])
            rows.append((conv_id, turn * 2 if rng.random() < 0.1 else turn, role, text, "x"))
        rows = [(r[0], i + (i > 3), *r[2:]) for i, r in enumerate(rows)]
        if rng.random() < 0.2:
            rows[0] = (rows[0][0], None, *rows[0][2:])
        out[conv_id] = rows
    return out


@pytest.mark.parametrize("piece_rows,longest", [(64, 9), (3, 30)])
def test_repair_is_the_cheapest(spark, piece_rows, longest):
    talks = made_up_conversations(piece_rows, 80, longest)
    rows = [row for talk in talks.values() for row in talk]
    random.Random(1).shuffle(rows)
    repair = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA), piece_rows)
    sums = {r.conv_id: r.sha256 for r in conversations.digest_turns(repair.turns).collect()}
    got = {r.conv_id: (*r[1:6], r.cost, r.audit, sums.get(r.conv_id)) for r in repair.report.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()}
    assert got == {conv_id: expected(talk) for conv_id, talk in talks.items()}
    assert all(re.fullmatch("[DIKR]+", row[6]) for row in got.values())


def test_repeated_and_missing_rows(spark):
    rows = [(1, 0, "user", "Hello.", None)] * 3 + [(2, None, None, None, None)]
    repair = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert {(r.conv_id, r.duplicate, r.blank, r.cost, r.audit) for r in repair.report.collect()} == {
        (1, 2, 0, 8, "KDDI"), (2, 0, 1, 3, "D")}
    empty = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.report.count() == empty.turns.count() == conversations.digest_turns(empty.turns).count() == 0


def test_very_long_text(spark):
    rows = [(7, 0, "user", "word " * 400_000 + ".", None), (7, 1, "assistant", "Yes.", None)]
    repair = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert repair.report.first().audit == "KK"
    assert conversations.digest_turns(repair.turns).first().sha256 == hashlib.sha256(
        f"user:{rows[0][3]}\nassistant:Yes.".encode()).hexdigest()
