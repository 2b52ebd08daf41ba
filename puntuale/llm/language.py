"""Language identification with interpolated Kneser-Ney character models, one per language.

Text is lower-cased and everything but letters becomes a single space. A run
of four characters is packed into a 64-bit key, 16 bits each, so contexts and
lower orders are bit fields of the key. The runs are counted over all training
documents, and every run is part of its language's model. The models are sorted
arrays in files that each machine maps into memory, so that they may grow with
the documents beyond what a process holds. The language with the
lowest cross-entropy per character wins; it is accepted if that entropy is no
higher than nearly all texts of that language show.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puntuale.llm.words import batches

ORDER = 4
DISCOUNT = 0.75
PREDICTED = "language string, entropy double, score double, accepted boolean"
UNKNOWN = "und"


class GramReader:
    """Turns texts into keys of four characters each."""

    def __init__(self) -> None:
        points = np.arange(0x110000)
        letter = np.fromiter((chr(p).isalpha() for p in points), dtype=bool, count=len(points))
        self.table = np.where(letter, points & 0xFFFF, 32).astype(np.uint64)

    def keys(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all texts in order, and how many each text has: its letters and the spaces between words."""
        lowered = [" " + t.lower() + " " for t in texts]
        points = self.table[np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
        kept = np.ones(len(points), dtype=bool)
        kept[1:] = (points[1:] != 32) | (points[:-1] != 32)
        points, owner = points[kept], owner[kept]
        keys = points.copy()
        for back in range(1, ORDER):
            earlier = np.full(len(points), 32, dtype=np.uint64)
            earlier[back:] = points[:-back]
            other = np.zeros(len(points), dtype=bool)
            other[back:] = owner[back:] != owner[:-back]
            earlier[other] = 32
            keys |= earlier << np.uint64(16 * back)
        real = np.ones(len(points), dtype=bool)
        real[:1] = False
        real[1:] = (owner[1:] == owner[:-1]) | (points[1:] != 32)
        return keys[real].view(np.int64), np.bincount(owner[real], minlength=len(texts))


def _at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], 0.0)


#: The arrays of the models: runs and their discounted shares, contexts and the weight of the next shorter run.
ARRAYS = {"grams": "<i8", "shares": "<f8", "contexts": "<i8", "weights": "<f8"}


@cache
def _mapped(name: str, kind: str) -> np.ndarray:
    return np.memmap(SparkFiles.get(f"{name}-{kind}"), dtype=ARRAYS[kind], mode="r")


@dataclass
class LanguageModels:
    """Interpolated Kneser-Ney models: the languages, where their arrays are, and the accepted entropies.

    ``spans`` has, by language and length of the runs, the first and last place
    in the arrays of runs, and then in those of contexts.
    """

    names: list[str]
    file: str
    spans: dict[tuple[str, int], list[int]]
    limits: np.ndarray

    def log_probability(self, name: str, keys: np.ndarray) -> np.ndarray:
        """Log probability in a language of each key's last character after the first three."""
        grams, shares, contexts, weights = (_mapped(self.file, kind) for kind in ARRAYS)
        first, last, *_ = self.spans[name, 1]
        value = np.full(len(keys), 1 / (last - first + 1))
        for n in range(1, ORDER + 1):
            first, last, first_context, last_context = self.spans[name, n]
            wanted = keys & np.int64((1 << 16 * n) - 1) if n < ORDER else keys
            weight = _at(contexts[first_context:last_context], weights[first_context:last_context], wanted >> 16)
            value = np.where(weight > 0, _at(grams[first:last], shares[first:last], wanted) + weight * value, value)
        return np.log(value)

    def entropies(self, texts: list[str], reader: GramReader,
                  names: list[str] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language (or in ``names``), and the number of characters."""
        names = names or self.names
        keys, sizes = reader.keys(texts)
        codes, found = pd.factorize(keys, sort=True)
        values = np.column_stack([self.log_probability(name, found) for name in names])
        sums = np.vstack([np.zeros((1, len(names))), np.cumsum(values[codes], axis=0, dtype=np.float64)])
        ends = np.cumsum(sizes)
        return -(sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1)[:, None], sizes


def count_grams(documents: DataFrame) -> DataFrame:
    """``lang, gram, amount`` over the whole texts of all documents with a language."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = GramReader()
        for frame in frames:
            for lang, texts in frame.groupby("lang", sort=False)["text"]:
                for part in batches(texts):
                    codes, found = pd.factorize(reader.keys(part)[0])
                    yield pd.DataFrame({"lang": lang, "gram": found, "amount": np.bincount(codes, minlength=len(found))})

    known = documents.select("lang", "text").where("lang is not null and text is not null")
    return (known.mapInPandas(run, "lang string, gram long, amount long")
            .groupBy("lang", "gram").agg(F.sum("amount").alias("amount")))


def model_arrays(counted: DataFrame) -> DataFrame:
    """The arrays of all models in pieces, in the order of language, length of the runs, and key."""
    runs = counted.select("lang", F.lit(ORDER).alias("n"), "gram", "amount")
    levels = runs
    for n in range(ORDER - 1, 0, -1):
        # A shorter run counts once for each character seen before it.
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * n) - 1)).alias("gram")
        runs = (runs.select("lang", shorter).groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("amount"))
                .select("lang", F.lit(n).alias("n"), "gram", "amount"))
        levels = levels.unionByName(runs)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if not parts:
            return
        for (lang, n), rows in pd.concat(parts).sort_values(["lang", "n", "gram"]).groupby(["lang", "n"]):
            grams, amounts = rows["gram"].to_numpy(dtype="<i8"), rows["amount"].to_numpy(dtype=float)
            contexts, at, kinds = np.unique(grams >> 16, return_inverse=True, return_counts=True)
            totals = np.bincount(at, amounts)
            arrays = (grams, np.maximum(amounts - DISCOUNT, 0) / totals[at], contexts, DISCOUNT * kinds / totals)
            yield pd.DataFrame({"lang": [lang], "n": [n], **{k: [v.tobytes()] for k, v in zip(ARRAYS, arrays)}})

    # All runs of a context are in one partition.
    return (levels.repartitionByRange("lang", "n", F.shiftright("gram", 16))
            .mapInPandas(run, "lang string, n int, " + ", ".join(f"{k} binary" for k in ARRAYS)))


def accepted_entropies(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """``lang, accepted``: slightly more than the entropy that 99.5% of all texts of a language stay within.

    Entropies are counted to four decimals, so that the quantile of any number of texts needs little memory.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = GramReader()
        for frame in frames:
            for lang, texts in frame.groupby("lang", sort=False)["text"]:
                for part in batches(texts):
                    yield pd.DataFrame({"lang": lang, "entropy": models.entropies(part, reader, [lang])[0][:, 0].round(4)})

    known = documents.select("lang", "text").where("lang is not null and text is not null")
    counted = known.mapInPandas(run, "lang string, entropy double").groupBy("lang", "entropy").agg(
        F.count(F.lit(1)).alias("texts"))
    return counted.groupBy("lang").agg((F.percentile("entropy", 0.995, F.col("texts")) * 1.05).alias("accepted"))


def fit(documents: DataFrame) -> LanguageModels | None:
    """Models of every language in ``documents``, and the entropies they accept, from all of its whole texts.

    None if no document has text and language.
    """
    folder, name = tempfile.mkdtemp(prefix="puntuale-languages-"), f"languages-{uuid.uuid4().hex}"
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    counted = count_grams(documents).persist()
    spans: dict[tuple[str, int], list[int]] = {}
    files = {kind: open(f"{folder}/{name}-{kind}", "wb") for kind in ARRAYS}
    for piece in model_arrays(counted).toLocalIterator():
        start = [files[kind].tell() // 8 for kind in ("grams", "contexts")]
        for kind, file in files.items():
            file.write(piece[kind])
        span = spans.setdefault((piece["lang"], piece["n"]), [start[0], 0, start[1], 0])
        span[1], span[3] = (files[kind].tell() // 8 for kind in ("grams", "contexts"))
    for file in files.values():
        file.close()
    counted.unpersist()
    if not spans:
        return None
    for kind in ARRAYS:
        documents.sparkSession.sparkContext.addFile(f"{folder}/{name}-{kind}")
    names = sorted({lang for lang, _ in spans})
    fitted = LanguageModels(names, name, spans, np.full(len(names), np.inf))
    for lang, accepted in accepted_entropies(documents, fitted).collect():
        fitted.limits[names.index(lang)] = accepted
    return fitted


def identify(text: str | Column, models: LanguageModels | None, certain_chars: int = 40) -> Column:
    """A struct per text: ``language``, ``entropy``, ``score`` from 0 to 1, and whether it is ``accepted``.

    The score is the language's share of the likelihood, tempered to that of a
    text of ``certain_chars`` characters at most. Null, and text without a
    letter, are ``und`` with score 0 and not accepted, as is all text if there is no model.
    """
    def run(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = GramReader()
        for texts in series:
            parts = [pd.DataFrame({"language": pd.Series(dtype=object), "entropy": pd.Series(dtype=float),
                                   "score": pd.Series(dtype=float), "accepted": pd.Series(dtype=bool)})]
            for part in batches(texts):
                if models is None:
                    parts.append(pd.DataFrame({"language": [UNKNOWN] * len(part), "entropy": 0.0, "score": 0.0,
                                               "accepted": False}))
                    continue
                entropy, sizes = models.entropies(part, reader)
                best = entropy.argmin(axis=1)
                lowest = entropy[np.arange(len(part)), best]
                odds = np.exp(-np.minimum(sizes, certain_chars)[:, None] * (entropy - lowest[:, None]))
                lettered = np.array([any(map(str.isalpha, t)) for t in part])
                parts.append(pd.DataFrame({
                    "language": np.where(lettered, np.array(models.names, dtype=object)[best], UNKNOWN),
                    "entropy": lowest, "score": np.where(lettered, 1 / odds.sum(axis=1), 0.0),
                    "accepted": lettered & (lowest <= models.limits[best])}))
            yield pd.concat(parts, ignore_index=True)

    return F.pandas_udf(run, PREDICTED)(text)
