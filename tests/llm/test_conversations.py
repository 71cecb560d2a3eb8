"""Conversation repair against an exhaustive search. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import sys
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from tripcast.llm import conversations
from tripcast.llm.conversations import AFTER, AFTER_DUE, DUE

SCHEMA = "conv_id long, turn long, role string, text string, cost string, edits string"


def first_faults(turns: list[tuple]) -> str:
    seen, faults = set(), ""
    for _, role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults += "b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t"
        seen.add((role, text))
    return faults


def cheapest(turns: list[tuple], faults: str) -> tuple[int, str, list[str]]:
    """Try every edit at every place; at most two insertions in a row can ever help."""

    @lru_cache(None)
    def best(place: int, state: int, inserted: int) -> tuple | None:
        found = []

        def edit(letter: str, cost: int, step: int, after: int, lines: list[str]) -> None:
            rest = best(place + step, after, 0 if step else inserted + 1)
            if rest:
                found.append((cost + rest[0], letter + rest[1], lines + rest[2]))

        if place == len(turns) and state in (0, 3):
            found.append((0, "", []))
        if inserted < 3:
            edit("I", 5, 0, AFTER_DUE[state], [f"{DUE[state]}:"])
        if place < len(turns):
            _, role, text = turns[place]
            edit("D", 2, 1, state, [])
            if faults[place] not in "bd":
                cut = 5 * (faults[place] == "t")
                edit("R", 1 + cut, 1, AFTER_DUE[state], [f"{DUE[state]}:{text}"])
                if role[:1] in AFTER[state]:
                    edit("K", cut, 1, AFTER[state][role[:1]], [f"{role}:{text}"])
        return min(found) if found else None

    return best(0, 0, 0)


def in_order(rows: list[tuple]) -> list[tuple]:
    turns = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).digest()))


def made_up(seed: int) -> dict[int | None, list[tuple]]:
    draw = random.Random(seed)
    roles, texts = ["user", "assistant", "system", None, "tool"], ["One.", "Two!", "Three", "Four?", "", " \n", None]
    talks = {
        i: [(draw.choice([None, *range(8)]), draw.choice(roles[: 3 + i % 3]), draw.choice(texts) if i % 2 else f"{draw.random()}.") for _ in range(i % 12 + 1)]
        for i in range(60)
    }
    # One conversation holds a third of all rows; one has no id.
    talks[1000] = [(t, draw.choice(roles), draw.choice(texts) + str(t % 7) if t % 5 else ".") for t in range(200) for texts in [["a.", "b"]]]
    talks[None] = [(0, "user", "Hello."), (0, "user", "Hello."), (1, "assistant", "Yes.")]
    return talks


@pytest.mark.parametrize("block", [4096, 2])
def test_repairs_match_an_exhaustive_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    sys.setrecursionlimit(10_000)
    talks = made_up(block)
    rows = [(conv, *turn, "extra", "extra") for conv, turns in talks.items() for turn in turns]
    found, turns = conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = {r["conv_id"]: r for r in found.collect()}
    digests = {r["conv_id"]: r["sha256"] for r in conversations.digest_turns(turns).collect()}
    repaired = {
        r["conv_id"]: [line for _, line in sorted(r["lines"])]
        for r in turns.groupBy("conv_id").agg(F.collect_list(F.struct("place", F.concat_ws(":", "role", "text"))).alias("lines")).collect()
    }
    assert found.keys() == talks.keys()
    for conv, given in talks.items():
        given = in_order(given)
        faults = first_faults(given)
        cost, edits, lines = cheapest(given, faults)
        numbers = {t for t, _, _ in given if t is not None}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(given, given[1:])]
        row = found[conv]
        assert (row["cost"], row["edits"]) == (cost, edits)
        assert (row["blank"], row["duplicate"], row["truncated"]) == tuple(map(faults.count, "bdt"))
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert repaired.get(conv, []) == lines
        assert digests.get(conv, hashlib.sha256(b"").hexdigest()) == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_no_conversations(spark):
    found, turns = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and conversations.digest_turns(turns).count() == 0
