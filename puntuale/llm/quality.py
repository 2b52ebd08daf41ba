"""Text quality by compression: how much better a dictionary of good texts compresses a text than one of bad texts.

Two zstandard dictionaries hold raw text of either class. Each text is cut
into pieces of a few kilobytes, so that a dictionary keeps its effect in long
texts, and every piece is compressed with both. The difference of the
compressed sizes over their sum, for the whole text and for its worst piece,
together with the compression ratio, gives a logistic probability fitted on
labelled texts that the dictionaries do not contain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puntuale.llm.sampling import fit_logistic, labelled_sample, sigmoid


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of good and bad text, and the calibration of the size difference."""

    good: bytes
    bad: bytes
    level: int
    piece_bytes: int
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def _compressors(model_good: bytes, model_bad: bytes, level: int) -> list:
    made = []
    for content in (model_good, model_bad):
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=level)
        made.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_checksum=False,
                                             write_dict_id=False))
    return made


def _size_features(text: str, good, bad, piece_bytes: int) -> list[float]:
    data = text.encode("utf-8", "replace")
    pieces = [data[i:i + piece_bytes] for i in range(0, max(len(data), 1), piece_bytes)]
    sizes = np.array([(max(len(p), 1), len(good.compress(p)), len(bad.compress(p))) for p in pieces], dtype=float)
    total, with_good, with_bad = sizes.sum(axis=0)
    apart = (sizes[:, 1] - sizes[:, 2]) / (sizes[:, 1] + sizes[:, 2])
    ratio = (sizes[:, 1] + sizes[:, 2]) / (2 * sizes[:, 0])
    return [(with_good - with_bad) / (with_good + with_bad), min(2.0, (with_good + with_bad) / (2 * total)),
            apart.max(), min(2.0, ratio.min()), np.log(total)]


def _products(features: np.ndarray) -> np.ndarray:
    """The features, and the products of every two of them."""
    n = features.shape[1]
    pairs = [features[:, i] * features[:, j] for i in range(n) for j in range(i, n)]
    return np.column_stack([features, *pairs])


def _calibrated(features: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    scaled = np.clip((features - centre) / scale, -8, 8)
    return np.column_stack([np.ones(len(features)), _products(scaled)])


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 3000,
        max_chars: int = 20000, dictionary_bytes: int = 256 << 10, excerpt_bytes: int = 600,
        level: int = 3, piece_bytes: int = 2000) -> CompressionModel | None:
    """Build the dictionaries and fit the calibration from a bounded labelled sample.

    At most ``per_class`` texts of each class, of up to ``max_chars`` characters,
    are read. Half of them fill the dictionaries with one excerpt each, the
    other half fit the calibration. None when either class has under two texts.
    """
    by_class: dict[int, list[str]] = {0: [], 1: []}
    for text, value in labelled_sample(documents, labels, label, per_class, max_chars):
        by_class[value].append(text)
    if min(map(len, by_class.values())) < 2:
        return None
    contents = []
    for value in (1, 0):
        excerpts = []
        for k, text in enumerate(by_class[value][::2]):
            data = text.encode("utf-8", "replace")
            start = (k * 7919) % max(1, len(data) - excerpt_bytes)
            excerpts.append(data[start:start + excerpt_bytes])
        contents.append(b"\n".join(excerpts)[:dictionary_bytes].ljust(8, b"\n"))
    good, bad = _compressors(*contents, level)
    held = [(text, value) for value in (0, 1) for text in by_class[value][1::2]]
    features = np.array([_size_features(text, good, bad, piece_bytes) for text, _ in held])
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    weights = fit_logistic(_calibrated(features, centre, scale), np.array([v for _, v in held], dtype=float))
    return CompressionModel(*contents, level, piece_bytes, centre, scale, weights)


def score(text: str | Column, model: CompressionModel | None) -> Column:
    """Probability that a text is good, from 0 to 1; null and empty texts are scored as empty.

    Without a model every text gets 0.5.
    """
    if model is None:
        return F.lit(0.5)

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = _compressors(model.good, model.bad, model.level)
        for texts in batches:
            features = np.array([_size_features(t or "", good, bad, model.piece_bytes) for t in texts])
            if len(features):
                values = sigmoid(_calibrated(features.reshape(-1, 5), model.centre, model.scale) @ model.weights)
            else:
                values = np.zeros(0)
            yield pd.Series(values, dtype=float)

    return F.pandas_udf(scores, "double")(text)
