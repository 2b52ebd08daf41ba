"""Quality rules for texts, chiefly how often their lines stand in other documents of the same host.

Menus, notices and licence lines recur on many pages of a site. Each line is
hashed in a normal form (letters A-Z in lower case, every digit as 0, one space
between words), and the documents of a host that hold it are counted. Lines in
too many of them are marked for removal, and a document that they leave with
too little is rejected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puntuale.session import run_folder

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
NORMAL_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000")
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINE = "struct<key: long, words: long, first: boolean>"


def repeated_words(words: list[bytes]) -> int:
    """Number of words in windows of five words that occur at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    codes = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)

    def numbered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left * len(words) + right, return_inverse=True)[1]

    pairs = numbered(codes[:-1], codes[1:])
    fours = numbered(pairs[:-2], pairs[2:])
    fives = numbered(fours[:-1], codes[4:])
    starts = np.flatnonzero(np.bincount(fives)[fives] > 1)
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str) -> tuple[tuple[int, ...], list[tuple[int | None, int, bool]]]:
    """The MEASURES of a text, and of each line its key, number of words, and whether the key is new in the text."""
    words, lines, keys, seen, repeated = [], [], set(), set(), 0
    for line in text.split("\n"):
        found = line.encode("utf-8", "replace").split()
        if not found:
            lines.append((None, 0, False))
            continue
        words += found
        repeated += line in seen
        seen.add(line)
        normal = hashlib.blake2b(b" ".join(found).translate(NORMAL_BYTES), digest_size=8).digest()
        key = int.from_bytes(normal, "little", signed=True)
        lines.append((key, len(found), key not in keys))
        keys.add(key)
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), repeated,
            repeated_words(words)), lines


def measured(documents: DataFrame, host: str) -> DataFrame:
    """Per document ``doc_id, host``, the MEASURES, and ``lines`` with the key of each line of the text."""
    names = ["doc_id", "host", *MEASURES, "lines"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [measure(text.as_py() or "") for text in batch.column("text")]
            lines = [line for _, found in results for line in found]
            key, words, first = zip(*lines) if lines else ((), (), ())
            parts = pa.StructArray.from_arrays(
                [pa.array(key, pa.int64()), pa.array(words, pa.int64()), pa.array(first, pa.bool_())], ["key", "words", "first"])
            ends = np.cumsum([0, *(len(found) for _, found in results)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("host"),
                 *(pa.array([m[k] for m, _ in results], pa.int64()) for k in range(len(MEASURES))),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)], names)

    # Hosts are compared by their hash, so that groups and joins work on numbers only.
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(host).alias("host"), "text")
    return rows.mapInArrow(run, f"doc_id long, host long, {', '.join(f'{m} long' for m in MEASURES)}, lines array<{LINE}>")


def judge_documents(documents: DataFrame, host: str = "source", min_documents: int = 10, share: float = 0.01,
                    min_words: int = 10, max_repeated: int = 20, min_left: int = 50) -> DataFrame:
    """Measures and verdict of each row of ``documents`` (``doc_id, text`` and the ``host`` column).

    ``n_words`` are stretches without ASCII white space, ``word_chars`` their
    characters, ``n_symbols`` the characters of ``#*$%&|<>``, ``n_dup_lines`` the
    lines equal to an earlier one, and ``n_repeat_words`` the words in windows of
    five words found again in the text. ``base_failed`` marks texts with fewer than
    ``min_words`` words or more than ``max_repeated`` percent of repeated ones.

    ``frequent_lines`` are the positions, from 0, of lines that stand in more than
    ``min_documents`` documents of the host and in more than ``share`` of them;
    ``n_left_words`` are the words on the other lines. ``kept`` is false if the base
    rules fail, or if fewer than ``min_words`` words or ``min_left`` percent of the
    words are left. A null text has no words; rows without a host share one; rows
    that repeat an id are judged, and counted, one by one.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "line-rules")
    measured(documents, host).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    lines = stored.select("row", "host", F.posexplode("lines").alias("at", "line")).select(
        "row", "host", "at", "line.*").where("key is not null")
    hosts = stored.groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    frequent = (lines.where("first").groupBy("host", "key").agg(F.count(F.lit(1)).alias("found"))
                .where(F.col("found") > min_documents).join(hosts, "host")
                .where(F.col("found") > share * F.col("documents")).select("host", "key"))
    removed = lines.join(frequent, ["host", "key"]).groupBy("row").agg(
        F.sum("words").alias("removed"), F.sort_array(F.collect_list("at")).alias("frequent_lines"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0).cast("long"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (stored.drop("lines").join(removed, "row", "left")
            .withColumn("n_left_words", left).withColumn("base_failed", failed)
            .select("doc_id", *MEASURES, "base_failed",
                    (~failed & (left >= min_words) & (100 * left >= min_left * F.col("n_words"))).alias("kept"),
                    "n_left_words", F.coalesce("frequent_lines", F.array().cast("array<int>")).alias("frequent_lines")))


def without_lines(text: Column, positions: Column) -> Column:
    """The text without the lines at the given positions, as ``judge_documents`` returns them."""
    lines = F.split(text, "\n", -1)
    return F.array_join(F.filter(lines, lambda line, at: ~F.array_contains(positions, at)), "\n")
