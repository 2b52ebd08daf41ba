"""Corpus jobs by name: each reads its tables under a folder and returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puntuale.llm import (bpe, exact, html_text, language, line_rules, mixing, near, neighbours, quality, repeats,
                          toxicity)
from puntuale.llm.sampling import fold
from puntuale.sources.tables import read_table

#: Labels of this one of five folds, and languages of this one of three, are held out from training.
HELD_OUT_LABELS = 0
HELD_OUT_LANGUAGES = 1
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def vocabulary_path(folder: str | None = None) -> str:
    """The word-style vocabulary in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without the passages that an earlier document or place already has."""
    return repeats.remove_repeats(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80% alike; the smallest id is kept."""
    return near.near_groups(read_table(spark, root, "documents"), words=2)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document the one with the same text, up to white space, that stays."""
    return exact.mark_copies(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the corpus takes, with sources weighing 5, 2, 1 in turn."""
    return mixing.mix(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, from labels outside the held-out fold."""
    documents = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(fold("doc_id", 5) != HELD_OUT_LABELS)
    return (documents.select("doc_id", (fold("doc_id", 5) == HELD_OUT_LABELS).alias("held_out"),
                             quality.score("text", quality.fit(documents, labels)).alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document, from labels outside the held-out fold."""
    documents = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(fold("doc_id", 5) != HELD_OUT_LABELS)
    return (documents.select("doc_id", (fold("doc_id", 5) == HELD_OUT_LABELS).alias("held_out"),
                             toxicity.score("text", toxicity.fit(documents, labels)).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    embeddings = read_table(spark, root, "embeddings")
    return neighbours.nearest(embeddings, embeddings.where(F.col("vec_id") % 20 == 0))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page, without what surrounds the article."""
    return read_table(spark, root, "pages").select("page_id", "url", html_text.extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from the texts outside the held-out fold."""
    documents = read_table(spark, root, "documents")
    models = language.fit(documents.where(fold("doc_id", 3) != HELD_OUT_LANGUAGES))
    return documents.select("doc_id", (fold("doc_id", 3) == HELD_OUT_LANGUAGES).alias("held_out"),
                            language.identify("text", models).alias("_found")).select(
        "doc_id", "held_out", F.col("_found.language").alias("lang_pred"), "_found.score", "_found.accepted")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    documents = read_table(spark, root, "documents")
    vocabulary = bpe.read_vocabulary(spark, vocabulary_path())
    return documents.select("doc_id", bpe.encode("text", vocabulary, digests_only=True).alias("_encoded")).select(
        "doc_id", "_encoded.*")


def line_frequency_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of each document, and whether enough is left of it without its source's recurring lines."""
    return line_rules.judge_documents(read_table(spark, root, "documents")).drop("frequent_lines")
