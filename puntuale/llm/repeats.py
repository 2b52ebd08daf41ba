"""Removal of passages that repeat within and across documents, by hashing runs of consecutive sentences.

A sentence ends at a word that ends in a full stop, an exclamation or a
question mark, or at a line end. From every sentence on, and up to every
sentence, the shortest run with enough words is hashed. Any passage of whole
sentences with twice that many words is thereby covered by runs that lie
inside it. The first place of each hash in the corpus, by document and
position, keeps its text; sentences that another place of it covers go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puntuale.llm.words import MULTIPLIER, WordHasher, batches, joined, mixed
from puntuale.session import run_folder

SENTENCE_ENDS = (ord("."), ord("!"), ord("?"))


def sentences(texts: list[str], hasher: WordHasher) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts as one buffer, where each ends in it, its words' hashes, and each sentence's first word and byte."""
    data, ends = joined(texts)
    starts, hashes = hasher.hashes(data)
    buffer = np.frombuffer(data, dtype=np.uint8)
    if not len(starts):
        return data, ends, hashes, starts, starts
    breaks = np.concatenate([[0], np.cumsum(buffer == 10)])
    white = hasher.white[buffer]
    word_ends = np.flatnonzero(white & ~np.concatenate([[True], white[:-1]]))
    stops = np.isin(buffer[word_ends - 1], SENTENCE_ENDS)
    new_line = np.diff(breaks[starts]) > 0
    first = np.concatenate([[0], np.flatnonzero(stops[:-1] | new_line) + 1])
    return data, ends, hashes, first, starts[first]


def runs(texts: list[str], min_words: int, hasher: WordHasher) -> pd.DataFrame:
    """``text, first, last, hash`` of every run: the text's position, its sentences from 0, and a 64-bit hash."""
    _, ends, hashes, first, begins = sentences(texts, hasher)
    owner = np.searchsorted(ends, begins, side="right")
    word = np.append(first, len(hashes))
    lower = np.searchsorted(owner, owner, side="left")
    upper = np.searchsorted(owner, owner, side="right")
    place = np.arange(len(first))
    onward = np.searchsorted(word, word[:-1] + min_words)
    back = np.searchsorted(word, word[1:] - min_words, side="right") - 1
    begin = np.concatenate([place[onward <= upper], back[back >= lower]])
    end = np.concatenate([onward[onward <= upper], place[back >= lower] + 1])
    size = len(first) + 1
    begin, end = np.divmod(np.unique(begin * size + end), size)
    up = np.cumprod(np.full(len(hashes) + 1, MULTIPLIER))
    down = np.cumprod(np.full(len(hashes) + 1, np.uint64(pow(int(MULTIPLIER), -1, 2**64))))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * up[:-1])])
    values = mixed((sums[word[end]] - sums[word[begin]]) * down[word[begin]])
    return pd.DataFrame({"text": owner[begin], "first": (begin - lower[begin]).astype(np.int32),
                         "last": (end - 1 - lower[begin]).astype(np.int32), "hash": values.view(np.int64)})


def _without(text: str, spans: np.ndarray | None, hasher: WordHasher) -> tuple[str, int, int]:
    """The text without the sentences of the spans, its number of sentences, and how many went."""
    data, _, _, _, begins = sentences([text], hasher)
    if spans is None or not len(begins):
        return text, len(begins), 0
    gone = np.zeros(len(begins) + 1, dtype=np.int64)
    np.add.at(gone, [s["first"] for s in spans], 1)
    np.add.at(gone, [s["last"] + 1 for s in spans], -1)
    gone = np.cumsum(gone)[:-1] > 0
    bounds = [*begins.tolist(), len(data) - 1]
    left = b"".join(data[a:b] for a, b, drop in zip(bounds, bounds[1:], gone) if not drop)
    return left.decode("utf-8", "replace").rstrip(), len(begins), int(gone.sum())


def remove_repeats(documents: DataFrame, min_words: int = 25) -> DataFrame:
    """Per document: ``text`` without repeated passages, ``n_sentences`` and ``n_removed``.

    Runs have at least ``min_words`` words, so repeated passages of whole
    sentences with twice as many go entirely, but for their first place; shorter
    common lines stay. Letter case A-Z and the kind of white space do not matter.
    Null text counts as empty. Documents without an id are returned as they are;
    rows that repeat an id share their spans, so equal rows lose the same.
    """
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for frame in frames:
            done = 0
            for texts in batches(frame["text"]):
                found = runs(texts, min_words, hasher)
                found.insert(0, "doc_id", frame["doc_id"].to_numpy()[done + found.pop("text").to_numpy()])
                done += len(texts)
                yield found

    def clean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for frame in frames:
            rows = [_without(text or "", spans, hasher) for text, spans in zip(frame["text"], frame["spans"])]
            result = pd.DataFrame(rows, columns=["text", "n_sentences", "n_removed"])
            result.insert(0, "doc_id", frame["doc_id"].astype("Int64").to_numpy())
            yield result

    spark = documents.sparkSession
    folder = run_folder(spark, "repeats")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.where(F.col("doc_id").isNotNull()).mapInPandas(find, "doc_id long, first int, last int, hash long") \
        .write.parquet(f"{folder}/runs")
    found = spark.read.parquet(f"{folder}/runs")
    place = F.struct("doc_id", "first", "last")
    repeated = (found.groupBy("hash").agg(F.min(place).alias("keep"), F.count(F.lit(1)).alias("places"))
                .where("places > 1").select("hash", "keep"))
    spans = (found.join(repeated, "hash").where(place != F.col("keep"))
             .groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    spans.write.parquet(f"{folder}/spans")
    return (texts.join(spark.read.parquet(f"{folder}/spans"), "doc_id", "left")
            .mapInPandas(clean, "doc_id long, text string, n_sentences long, n_removed long"))
