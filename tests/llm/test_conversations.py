"""Conversation repair and the prefix trie against brute force; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from puntuale.llm.conversation_repair import cheapest_edits, repair, summarise
from puntuale.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\v\f\r"


@lru_cache(None)
def best_repair(codes: str, ends_with: str = "", inserted: int = 0) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, by trying every edit; ``ends_with`` is the last role's initial."""
    needed = "a" if ends_with == "u" else "u"
    found = [(0, "")] if not codes and ends_with in ("", "a") else []

    def go_on(cost, edit, rest, state, count=0):
        more = best_repair(rest, state, count)
        found.append((cost + more[0], edit + more[1]))

    if inserted < 3:
        go_on(5, "I", codes, needed, inserted + 1)
    if codes:
        code, rest = codes[0], codes[1:]
        go_on(2, "D", rest, ends_with)
        if code != "-":
            extra = 5 if code.isupper() else 0
            go_on(1 + extra, "R", rest, needed)
            if code.lower() == needed or code.lower() == "s" and not ends_with:
                go_on(extra, "K", rest, code.lower())
    return min(found, default=(10**9, ""))


def test_cheapest_edits_match_trying_all():
    for length in range(5):
        for codes in map("".join, itertools.product("suaoSUAO-", repeat=length)):
            assert cheapest_edits(codes) == best_repair(codes)[1]
    draw = random.Random(1)
    for _ in range(1000):
        codes = "".join(draw.choices("suauauauaUAO-o", k=draw.randint(5, 30)))
        assert cheapest_edits(codes) == best_repair(codes)[1]


def test_long_conversation_is_repaired():
    edits = cheapest_edits("ua" * 5000 + "u")
    assert len(edits) == 10_001 and edits.count("D") == 1


def in_order(turns: list[tuple]) -> list[tuple]:
    cleaned = [(turn, role or "", text or "") for turn, role, text in turns]
    return sorted(cleaned, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


def expected_summary(turns: list[tuple]) -> tuple:
    rows, seen, codes = in_order(turns), set(), ""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        last = text.strip(WHITE)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in tuple("sua") else "o"
        codes += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    cost, audit = best_repair(codes)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    lines, left, last = [], iter(rows), ""
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[:1]
            lines.append(f"{role}:{text}")
    return (gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    draw = random.Random(7)
    texts = ["Yes.", "No!", "And then", "  ", "", None, "Why?\n", "é漢.", "Stop. ", "long " * 3000 + "end."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    found = {i: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))]
             for i in range(300)}
    found[-5] = [(0, "user", "Hello."), (1, "assistant", "Hello."), (1, "assistant", "Hello.")]
    return found


def as_rows(conversations):
    return [(i, *turn) for i, turns in conversations.items() for turn in turns]


def test_repairs_match_brute_force(spark, conversations):
    turns = spark.createDataFrame(as_rows(conversations), SCHEMA).withColumn("edit", F.lit("other")).repartition(5)
    found = {r["conv_id"]: tuple(r)[1:] for r in summarise(repair(turns)).collect()}
    assert found == {i: expected_summary(t) for i, t in conversations.items()}


def test_repaired_turns_alternate(spark, conversations):
    turns = spark.createDataFrame(as_rows(conversations), SCHEMA)
    rows = repair(turns).where("role is not null").orderBy("conv_id", "step").collect()
    for _, group in itertools.groupby(rows, lambda r: r["conv_id"]):
        roles = "".join(r["role"][0] for r in group).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert summarise(repair(empty)).count() == 0
    assert prefix_trie(empty).count() == 0


def expected_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    paths = {i: tuple((role, text) for _, role, text in in_order(turns)) for i, turns in conversations.items()}
    for i, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(i)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        ends = ",".join(map(str, sorted(i for i in ids if paths[i] == node)))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                  sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block_turns", [1, 7, 50, 1 << 16])
def test_trie_matches_brute_force(spark, block_turns):
    draw = random.Random(3)
    said = [("user", "Hello there."), ("assistant", "How can I help?"), ("user", "one two three"), (None, None), ("user", "")]
    made = {i: [(k, *draw.choice(said[:draw.randint(1, 5)])) for k in range(draw.randint(0, 5))] for i in range(-3, 150)}
    made |= {i: [(0, *said[0]), (None, *said[1]), (2, *said[2])] for i in range(200, 260)}
    ids = spark.createDataFrame([(i,) for i in made], "conv_id long")
    turns = spark.createDataFrame(as_rows(made), SCHEMA).withColumn("path", F.lit(1)).withColumn("key", F.lit("x"))
    rows = prefix_trie(turns, ids, block_turns=block_turns).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    assert {tuple(r) for r in rows} == expected_trie(made)
