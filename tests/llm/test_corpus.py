"""Corpus operators against brute force, exact round trips and held-out accuracy; all texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from puntuale.llm import bpe, exact, html_text, jobs, language, mixing, near, neighbours, quality, repeats, toxicity
from puntuale.llm.sampling import fold

SCHEMA = "doc_id long, text string, source string"


def words(seed: int, n: int) -> list[str]:
    random.seed(seed)
    return ["".join(random.choices("abcdefghij", k=random.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Prose with copies, near copies of several distances, and odd rows; one column has a name the operators use."""
    rows = [(i, " ".join(words(i, 40 + i % 30))) for i in range(60)]
    for i in range(60, 140):
        base = rows[i % 20][1].split()
        for k in range(i % 9):
            base[(k * 7 + i) % len(base)] = f"new{i}x{k}"
        rows.append((i, " ".join(base)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "one"), (204, "ONE "), (205, "one two"), (206, "one\ttwo"),
             (207, "word " * 30_000), (None, "one two"), (208, "é ü ß 漢字")]
    return spark.createDataFrame([(*r, f"s{(r[0] or 0) % 4}") for r in rows], SCHEMA).withColumn("score", F.lit("x"))


def test_near_groups_match_all_pairs(documents):
    texts = {r["doc_id"]: (r["text"] or "").encode().lower().split() for r in documents.collect() if r["doc_id"] is not None}
    sets = {i: set(zip(t, t[1:])) if len(t) > 1 else {tuple(t)} if t else set() for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    rows = near.near_groups(documents, words=2).collect()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()} | {None: (1, None)}
    assert len(rows) == documents.count() and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    assert len(set(group.values())) < len(group) - 20


def test_edited_copies_are_grouped_with_their_original(spark):
    """Copies are over 80% like their original, but less like each other; a second original shares much of the first."""
    def edited(text: list[str], name: str, changes: int) -> list[str]:
        places = set(random.sample(range(1, 199, 2), changes))
        return [f"{name}x{k}" if k in places else word for k, word in enumerate(text)]

    first = [f"w{k}" for k in range(200)]
    random.seed(8)
    second = edited(first, "second", 17)
    rows = [(5000, first), *((i, edited(first, f"c{i}", 10)) for i in range(1000))]
    rows += [(6000, second), *((i, edited(second, f"c{i}", 10)) for i in range(2000, 2040))]
    table = spark.createDataFrame([(i, " ".join(text), "") for i, text in rows], SCHEMA)
    found = {r["doc_id"]: r["component_id"] for r in near.near_groups(table, words=2).collect()}
    assert found == {i: 2000 if 2000 <= i < 2040 or i == 6000 else 0 for i, _ in rows}


def test_exact_copies_match_grouping(documents):
    rows = [(r["doc_id"], re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")) for r in documents.collect()]
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    expected = sorted((str(i), min(k for k in groups[t] if k is not None), len(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                      for i, t in rows)
    found = sorted((str(r["doc_id"]), r["keep_id"], r["group_size"], r["text_sha256"]) for r in exact.mark_copies(documents).collect())
    assert found == expected


def test_perfect_hash_gives_every_digest_its_own_slot():
    digests = exact._words([hashlib.sha256(str(i).encode()).digest() for i in range(5000)])
    levels, slots = exact.perfect_hash(digests)
    assert sorted(slots) == list(range(5000))
    assert (exact.slots_of(digests, levels) == slots).all()


def test_mix_meets_capped_targets(spark):
    rows = [(i, "w " * (i % 50), "abc"[i % 3] if i % 10 else None) for i in range(900)] + [(1000, "x " * 40, "tiny")]
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 3 * found["size"]).all()
    taken = found.groupby(["source_size", "target"])["taken"].sum().reset_index()
    assert np.allclose(taken["taken"], taken["target"], rtol=0.03, atol=3)
    assert abs(taken["target"].sum() - found["size"].sum()) < 1
    assert (taken["target"] <= 3 * taken["source_size"]).all()


def test_repeated_passages_keep_their_first_place(spark):
    passage = ". ".join(" ".join(words(k, 12)).capitalize() for k in range(900, 905)) + "."
    own = [". ".join(" ".join(words(k * 10 + j, 11)) for j in range(4)) + "." for k in range(3)]
    rows = [(1, own[0] + " " + passage, ""), (2, own[1] + "\n" + passage + " " + own[2], ""), (3, "Yes. No.", ""), (4, "Yes. No.", ""),
            (5, None, "")]
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (rows[0][1], 0), 2: (own[1] + "\n" + own[2], 5), 3: ("Yes. No.", 0), 4: ("Yes. No.", 0), 5: ("", 0)}


def test_encoding_equals_the_library():
    path = jobs.vocabulary_path()
    library, own = Tokenizer.from_file(path), bpe.Encoder(open(path, encoding="utf-8").read())
    random.seed(3)
    texts = ["", " \n", "it's WE'LL don't", "a<|endoftext|>b", "ΑΣ Σ İ ﬁ é́", "x" * 3000, "a\x1cb \x00", "漢字 \U0001F600 ½ ²",
             *["".join(random.choices("aeinrst '.,!é漢😀3", k=60)) for _ in range(300)]]
    for text, (ids, decoded) in zip(texts, own.encode_batch(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_neighbour_search_finds_the_nearest(spark):
    random_vectors = np.random.default_rng(1).standard_normal((1500, 16))
    random_vectors[700:760] = random_vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), shard_vectors=600).toPandas()
    hits = 0
    for query, near_rows in found.groupby("query_id"):
        scores = (random_vectors * random_vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        hits += len(set(best) & set(near_rows["vec_id"]))
        assert near_rows.sort_values("rank")["score"].is_monotonic_decreasing and len(near_rows) == 20
    assert found["query_id"].nunique() == 75 and hits >= 0.95 * 75 * 20


def test_main_text_leaves_out_the_surroundings():
    page = ("<html><head><title>T</title></head><body><nav><a href=1>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>A &amp; b</h1><p>First <i>para</i>graph\n of&nbsp;text.<p>Second one.<script>x('</p>')</script></article>"
            "<section id=comments><p>Nice post</p></section><footer>&copy;</footer></body></html>")
    assert html_text.main_text(page) == "A & b\nFirst paragraph of text.\nSecond one."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<div><a") == ""


def test_encoding_of_long_words_and_recent_characters():
    path = jobs.vocabulary_path()
    library, own = Tokenizer.from_file(path), bpe.Encoder(open(path, encoding="utf-8").read())
    letters = random.Random(3)
    texts = ["".join(letters.choices("aeinorst", k=40_000)), "a" * 5_001, "ab" * 700 + " short " + "\u00e9" * 900,
             *(f"ab{chr(c)}cd {chr(c)}{chr(c)}?" for c in (0x558, 0x58B, 0x58C, 0xC5C, 0xCDC, 0x208F, 0x209D, 0x209F, 0x1C89))]
    expected = [np.array(library.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert [ids for ids, _ in own.encode_batch(texts)] == expected


PARAGRAPHS = [f"Paragraph {n} of an article that was made up for this test, long enough to count as text." for n in range(6)]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


def test_main_text_keeps_all_of_a_marked_article():
    links = "<p><a href=1>First source</a> <a href=2>Second source</a></p><ul><li><a href=3>Third source</a></li></ul>"
    odd = "<p class='market-share'>Shares rose.</p><p title='a hidden valley'>The valley is quiet.</p>"
    expected = "\n".join([*PARAGRAPHS, "First source Second source", "Third source", "Shares rose.", "The valley is quiet."])
    article = f"<article>{BODY}{links}{odd}<p hidden>x</p><p style='display: none'>y</p></article>"
    for page in (article, f"<form action=/>{article}<input name=q></form>"):
        assert html_text.main_text(f"<body><nav><a href=/>Home</a></nav>{page}<form><p>Sign up</p></form></body>") == expected


def test_main_text_leaves_notices_beside_an_unmarked_article():
    around = "<p>We value your privacy.</p>{}<p>Copyright by nobody.</p>"
    whole = f"<div>{BODY}</div>"
    assert html_text.main_text(f"<body><div>{around.format(whole)}</div></body>") == "\n".join(PARAGRAPHS)
    parts = f"<div><section>{BODY}</section><section>{BODY}</section></div>"
    assert html_text.main_text(f"<body><div>{around.format(parts)}</div></body>") == "\n".join(PARAGRAPHS * 2)


def held_out_accuracy(found, table, label: str) -> float:
    joined = found.where("held_out").join(table.select("doc_id", label), "doc_id").where(F.col(label).isNotNull())
    return joined.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_classifiers_are_accurate_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels, documents = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("labels", "documents"))
    assert held_out_accuracy(jobs.quality_scores(spark, root), labels, "quality") > 0.96
    assert held_out_accuracy(jobs.toxicity_scores(spark, root), labels, "toxic") > 0.96
    languages = jobs.document_languages(spark, root).withColumnRenamed("lang_pred", "predicted")
    assert held_out_accuracy(languages, documents, "lang") > 0.98


def test_misspelt_toxic_words_are_caught(spark, data_dir):
    """The words that only toxic texts share get their first or last letter twice."""
    root = os.path.join(data_dir, "sf0.1")
    labels, documents = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("labels", "documents"))
    learnt = labels.where(fold("doc_id", 5) != 0)
    seen = {0: collections.Counter(), 1: collections.Counter()}
    for row in documents.join(learnt, "doc_id").where("toxic is not null").select("text", "toxic").collect():
        seen[row.toxic].update(set(re.findall(r"\w+", (row.text or "").lower())))
    telling = {word for word, texts in seen[1].items() if texts >= 5 and texts > 20 * seen[0][word]}
    held = documents.join(labels.where(fold("doc_id", 5) == 0), "doc_id").select("doc_id", "text", "toxic").toPandas()
    score = toxicity.score("text", toxicity.fit(documents, learnt))
    assert telling
    for change in (lambda w: w[0] + w, lambda w: w + w[-1]):
        texts = [re.sub(r"\w+", lambda m: change(m[0]) if m[0].lower() in telling else m[0], text or "") for text in held["text"]]
        changed = spark.createDataFrame(held.assign(text=texts)).withColumn("score", score)
        found = {r.toxic: r.share for r in changed.groupBy("toxic").agg(
            F.avg((F.col("score") >= 0.5).cast("int")).alias("share")).collect()}
        assert found[1] > 0.7 and found[0] < 0.03, found


def test_language_models_keep_every_run(spark):
    """Random letters, made up for the test: nearly every run of four is new."""
    letters = np.random.default_rng(2).integers(0x4E00, 0x9FA5, (40, 15_000))
    rows = [(i, "".join(map(chr, line)), "many") for i, line in enumerate(letters)] + [(100, "abab", "few")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.fit(table)
    distinct = np.unique(language.GramReader().keys([text for _, text, lang in rows if lang == "many"])[0])
    first, last, *_ = models.spans["many", 4]
    assert last - first == len(distinct) > 500_000
    every = np.array([ord(c) for c in "ab "] + [0x3042], dtype=np.int64) + (32 << 32 | ord("a") << 16)
    assert np.isclose(np.exp(models.log_probability("few", every)).sum(), 1)


def test_accepted_entropies_come_from_every_text(spark):
    """Texts made up for the test: the only one of a language is very long."""
    rows = [(i, "one two three four", "short") for i in range(30)] + [(100, "uno due tre " * 2_500, "long")]
    models = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    reader = language.GramReader()
    for place, text in enumerate((rows[-1][1], rows[0][1])):
        own = models.entropies([text], reader)[0][0, place]
        assert np.isclose(models.limits[place], own * 1.05, atol=1e-4)


def test_models_without_training_data_and_empty_tables(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.fit(documents, labels) is None and toxicity.fit(documents, labels) is None
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert language.fit(unlabelled) is None
    assert {r[0] for r in documents.select(language.identify("text", None)["language"]).collect()} == {"und"}
    empty = documents.limit(0)
    for result in (near.near_groups(empty), exact.mark_copies(empty), mixing.mix(empty), repeats.remove_repeats(empty)):
        assert result.count() == 0
