"""Quality measures and recurring lines against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from puntuale.llm.line_rules import judge_documents, without_lines

SCHEMA = "doc_id long, text string, source string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normal(line: str) -> str:
    return re.sub("[0-9]", "0", re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(words_of(line))))


def expected_rows(rows: list[tuple], min_documents: int, share: float) -> list[tuple]:
    holders, hosts = defaultdict(set), defaultdict(int)
    for at, (_, text, source) in enumerate(rows):
        hosts[source] += 1
        for line in (text or "").split("\n"):
            holders[source, normal(line)].add(at)
    found = []
    for doc_id, text, source in rows:
        words, lines = words_of(text), (text or "").split("\n")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)}
        frequent = [k for k, line in enumerate(lines) if words_of(line)
                    and len(holders[source, normal(line)]) > max(min_documents, share * hosts[source])]
        left = len(words) - sum(len(words_of(lines[k])) for k in frequent)
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        found.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                      sum(bool(words_of(line)) and line in lines[:k] for k, line in enumerate(lines)), len(covered), failed,
                      not failed and left >= 10 and 100 * left >= 50 * len(words), left, frequent))
    return found


def test_rules_match_brute_force(spark):
    draw = random.Random(5)
    menu = ["Home | About | Contact us", "Page 12 of 90", "page 3  of 14", "All rights reserved. © 2020", "<b>#1</b> $5 & more"]
    rows = []
    for i in range(400):
        own = [" ".join(draw.choices(["alpha", "beta", "Gamma", "délta", "漢字", "x y"], k=draw.randint(0, 12)))
               for _ in range(draw.randint(1, 4))]
        lines = own + draw.choices(menu, k=draw.randint(0, 3)) + own[:draw.randint(0, 1)]
        rows.append((i, draw.choice(["\n", "\n", "\n\n"]).join(lines), draw.choice(["a", "a", "a", "b", None])))
    rows += [(500, None, "a"), (501, "", "a"), (502, " \n\t\n", "b"), (None, "no id here", "b"), (7, menu[0], "a"), (7, menu[0], "a")]
    rows.append((503, "\n".join(f"line {'abcdefghij'[k % 10]} {k}" for k in range(300)), None))
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("host", F.lit("x")).withColumn("lines", F.lit(1)).repartition(6)
    key = lambda r: (str(r[0]), str(r))
    for least, share in ((10, 0.01), (3, 0.2)):
        found = judge_documents(documents, min_documents=least, share=share).collect()
        assert sorted(map(tuple, found), key=key) == sorted(expected_rows(rows, least, share), key=key)


def test_no_documents(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lines_are_cut_from_the_text(spark):
    row = spark.createDataFrame([("a\n\nb\nc\n", [2, 3])], "text string, at array<int>")
    assert row.select(without_lines(F.col("text"), F.col("at"))).first()[0] == "a\n\n"
