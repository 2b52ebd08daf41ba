"""Prepare a document table for training in five stages, each stored before the next one reads it.

Low-quality texts go first, then exact and near copies; the rest is mixed to
the sources' target weights and encoded. Every stage but the last returns the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puntuale.llm import bpe, exact, jobs, mixing, near, quality
from puntuale.llm.sampling import fold
from puntuale.session import run_folder
from puntuale.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """``doc_id, text, source, row``: each row of ``docs`` under an id of its own, with all its columns in ``row``.

    An id that stands in one row only stays. Rows that share one, or have none,
    get new ids above all others.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "numbered")
    held = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source", F.struct(*docs.columns).alias("row"))
    held.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1 or doc_id is null").write.parquet(
        f"{folder}/shared-ids")
    shared = spark.read.parquet(f"{folder}/shared-ids").select(F.col("doc_id").alias("shared_id"))
    same = F.col("doc_id").eqNullSafe(F.col("shared_id"))
    highest = held.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    held.join(shared, same, "left_semi").orderBy("doc_id", "text").withColumn(
        "doc_id", F.lit(highest + 1) + F.monotonically_increasing_id()).write.parquet(f"{folder}/renumbered")
    return held.join(shared, same, "left_anti").unionByName(spark.read.parquet(f"{folder}/renumbered"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; it learns from the labels of these documents."""
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 5) != jobs.HELD_OUT_LABELS)
    scored = docs.select(F.struct(*docs.columns).alias("row"), quality.score("text", quality.fit(docs, labels)).alias("score"))
    return scored.where(F.col("score") >= jobs.QUALITY_THRESHOLD).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group with equal texts."""
    rows = numbered(docs)
    return rows.join(exact.mark_copies(rows).where(~F.col("kept")), "doc_id", "left_anti").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by sets of five-word shingles that are at least 80% alike."""
    rows = numbered(docs)
    return rows.join(near.near_groups(rows).where(~F.col("kept")), "doc_id", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: the words taken over its own, rounded to whole copies.

    The rounding is drawn from a hash of the id, so that a source's copies have its
    target size on average; documents without words are not taken.
    """
    rows = numbered(docs)
    share = F.col("taken") / F.greatest("size", F.lit(1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(1 << 20)) / float(1 << 20)
    copies = mixing.mix(rows).select("doc_id", F.floor(share + draw).cast("int").alias("copies")).where("copies > 0")
    return rows.join(copies, "doc_id").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, and the text they decode to."""
    vocabulary = bpe.read_vocabulary(spark, jobs.vocabulary_path())
    return docs.select("doc_id", "source", bpe.encode("text", vocabulary).alias("encoded")).select(
        "doc_id", "source", "encoded.*")


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` and return what the last one gives."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
