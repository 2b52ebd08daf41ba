"""The five corpus stages on repeated, missing and clashing ids; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def prose(seed: int, size: int = 60) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(size)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good prose and bad repetition with labels, and odd rows: the texts under an id may be equal, alike or different."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, " ".join(prose(i))) for i in range(200)] + [(i, "buy now " * 20 + str(i)) for i in range(200, 300)]
    labels = [(i, int(i < 200), 0) for i in range(300)]
    odd = [" ".join(prose(k)) for k in range(1000, 1006)]
    rows += [(400, odd[0]), (400, odd[0]), (400, odd[0]), (401, odd[1]), (401, odd[2]), (402, odd[2]),
             (None, odd[3]), (None, odd[4]), (403, odd[5]), (403, odd[5] + " changed"), (404, None), (405, "")]
    spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", 0, "x") for i, t in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, odd


def kept_texts(stage, spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    return [r["text"] for r in result.select("text").collect()]


def test_copies_go_row_by_row(spark, tables):
    folder, odd = tables
    exact = kept_texts(corpus_pipeline.drop_exact_copies, spark, folder)
    assert [exact.count(t) for t in odd] == [1] * 6 and exact.count(odd[5] + " changed") == 1
    assert sum(not t for t in exact) == 1
    near = kept_texts(corpus_pipeline.drop_near_copies, spark, folder)
    assert [near.count(t) for t in odd[:5]] == [1] * 5
    assert near.count(odd[5]) + near.count(odd[5] + " changed") == 1


def test_low_quality_goes(spark, tables):
    texts = kept_texts(corpus_pipeline.drop_low_quality, spark, tables[0])
    assert not any(t and t.startswith("buy now") for t in texts) and sum(bool(t) for t in texts) >= 205


def test_mix_takes_no_row_more_than_three_times(spark, tables):
    folder, odd = tables
    texts = kept_texts(corpus_pipeline.mix_sources, spark, folder)
    assert texts.count(odd[0]) <= 9 and max(texts.count(t) for t in odd[3:5]) <= 3
    assert all(texts) and len(texts) > 200


def test_all_stages(spark, tables):
    rows = corpus_pipeline.run(spark, tables[0]).collect()
    assert rows and all(len(r["ids"]) % 4 == 0 for r in rows)


def test_no_documents(spark, tables):
    folder = tables[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
