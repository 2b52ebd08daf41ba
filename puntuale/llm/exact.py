"""Exact deduplication against a minimal perfect hash of the texts seen before.

A text's identity is the SHA-256 of its text with every run of white space
made one space. The distinct digests of the history are split by digest into
shards of bounded size, and each shard gets a minimal perfect hash: a cascade
of bit arrays in which a digest takes the first level where no other digest
shares its position. The rank of its bit is its slot, which holds the whole
digest and the winner, the document that stays. A lookup compares the slot's
digest byte by byte, since a text outside the history also reaches some slot.
Digests the history lacks are grouped among themselves.

Only digests are moved, never texts, and equal digests are combined before the
shuffle, so thousands of copies reach a shard as a few rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puntuale.session import run_folder

INDEX_SCHEMA = "shard long, levels array<binary>, digests binary, winners binary"
FOUND_SCHEMA = "digest binary, winner long, copies long, known boolean"


def digests(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` of every document; null text counts as empty."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))


def _distinct(digested: DataFrame) -> DataFrame:
    return digested.groupBy("digest").agg(F.min("doc_id").alias("winner"), F.count(F.lit(1)).alias("copies"))


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")


def _words(keys: np.ndarray) -> np.ndarray:
    """Digests as rows of four 64-bit words."""
    return np.frombuffer(b"".join(keys), dtype="<u8").reshape(-1, 4)


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Position of each digest in a level's bit array."""
    mixed = words[:, level % 4] + np.uint64(level) * (words[:, (level + 1) % 4] | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(11)) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit arrays of the cascade, and each distinct digest's slot from 0 to the number of digests less 1."""
    levels, slots = [], np.full(len(words), -1, dtype=np.int64)
    left, before = np.arange(len(words)), 0
    while len(left):
        size = 2 * len(left) + 1
        at = _positions(words[left], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        slots[left[placed]] = before + np.cumsum(alone)[at[placed]] - 1
        before += int(alone.sum())
        levels.append(alone)
        left = left[~placed]
    return levels, slots


def slots_of(words: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each digest, or -1; a digest outside the index may get any slot."""
    slots = np.full(len(words), -1, dtype=np.int64)
    left, before = np.arange(len(words)), 0
    for number, alone in enumerate(levels):
        at = _positions(words[left], number, len(alone))
        placed = alone[at]
        slots[left[placed]] = before + np.cumsum(alone)[at[placed]] - 1
        before += int(alone.sum())
        left = left[~placed]
    return slots


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """One row per shard from rows of a distinct ``digest`` and its ``winner``: the bit arrays and the slots' contents."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        levels, slots = perfect_hash(_words(rows["digest"]))
        order = np.argsort(slots)
        return pd.DataFrame({
            "shard": [int(rows["shard"].iloc[0])],
            "levels": [[len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in levels]],
            "digests": [b"".join(rows["digest"].to_numpy()[order])],
            "winners": [rows["winner"].to_numpy(dtype=np.int64)[order].tobytes()]})

    return (history.select("digest", "winner", _shard(shards)).groupBy("shard").applyInPandas(build, INDEX_SCHEMA))


def look_up(distinct: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Resolve rows of a distinct ``digest``, its first id ``winner`` and its number of ``copies``.

    A digest of the history gets the winner stored there and ``known`` true;
    any other keeps its own first id.
    """
    def find(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        winner = rows["winner"].astype("Int64").reset_index(drop=True)
        known = np.zeros(len(rows), dtype=bool)
        if len(rows) and len(found):
            shard = found.iloc[0]
            levels = [np.unpackbits(np.frombuffer(x, np.uint8, offset=8), count=int.from_bytes(x[:8], "little")) > 0
                      for x in shard["levels"]]
            words, held = _words(rows["digest"]), _words([shard["digests"]])
            slots = slots_of(words, levels)
            known = (slots >= 0) & (held[slots] == words).all(axis=1)
            winner[known] = np.frombuffer(shard["winners"], dtype=np.int64)[slots[known]]
        return pd.DataFrame({"digest": rows["digest"].to_numpy(), "winner": winner,
                             "copies": rows["copies"].to_numpy(), "known": known})

    keyed = distinct.withColumn("shard", _shard(shards))
    return keyed.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(find, FOUND_SCHEMA)


def mark_copies(documents: DataFrame, shard_digests: int = 20_000) -> DataFrame:
    """Per document: ``keep_id``, ``group_size``, ``kept`` and the digest of its normalised text.

    The lower half of the span of ids is the history; every digest is looked up
    in its index, and those it lacks are grouped among themselves. So of equal
    texts the smallest id stays. Documents without an id stay only if no copy
    has an id. Rows that repeat an id with the same text are kept or dropped
    together. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "exact-copies")
    digests(documents).write.parquet(f"{folder}/digests")
    digested = spark.read.parquet(f"{folder}/digests")
    rows, low, high = digested.agg(F.count(F.lit(1)), F.min("doc_id"), F.max("doc_id")).first()
    middle = ((low or 0) + (high or 0)) // 2
    shards = rows // shard_digests + 1
    build_index(_distinct(digested.where(F.col("doc_id") <= middle)), shards).write.parquet(f"{folder}/index")
    groups = look_up(_distinct(digested), spark.read.parquet(f"{folder}/index"), shards)
    return digested.join(groups, "digest").select(
        "doc_id", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("winner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), F.col("known").alias("in_history"))
