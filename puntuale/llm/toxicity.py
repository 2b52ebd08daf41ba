"""Toxicity of texts: a bidirectional gated recurrent network with attention, over overlapping windows of words.

A word enters as the sum of a learned vector of its own and the mean of those of
its runs of three characters, so that misspelt and unseen forms count too.
A window's states in both directions are pooled by attention into one score. A
text is as toxic as its most toxic window, calibrated for the number of windows.

Labels belong to whole texts. Training therefore picks the window of each text
that scores highest so far, at first by the log odds of its words, and learns
from that one. Everything runs in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puntuale.llm.sampling import fit_logistic, labelled_sample, sigmoid
from puntuale.llm.words import WordHasher, batches, joined

WINDOW, STEP = 32, 16
INPUTS, STATES = 8, 8
# Share of the words that training shows by their characters alone, as if they were unknown.
UNKNOWN = 0.3


def _logistic(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of every window: one each ``STEP`` words until the text's end is covered."""
    count = np.maximum(1, -(-(sizes - WINDOW) // STEP) + 1)
    owner = np.repeat(np.arange(len(sizes)), count)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return owner, np.repeat(np.cumsum(sizes) - sizes, count) + turn * STEP


def _places(starts: np.ndarray, ends: np.ndarray, words: int) -> np.ndarray:
    """Word of each step and window, ``words`` standing for the padding past a text's end."""
    place = starts + np.arange(WINDOW)[:, None]
    return np.where(place < ends, place, words)


@dataclass
class Vocabulary:
    """Sorted hashes; a word's number is its place from 1 on, and 0 if it is not among them."""

    hashes: np.ndarray

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, 0)


@dataclass
class Spellings:
    """Character runs of distinct words, one word after the other; those of word ``i`` end before ``ends[i]``."""

    runs: np.ndarray
    ends: np.ndarray

    @classmethod
    def read(cls, words: list[bytes]) -> Spellings:
        """Every three characters in a row of each word, with a space before and after it, as one integer each."""
        codes = np.frombuffer(b" ".join([b"", *words, b""]).decode().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        runs = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
        # A run with a space in its middle would join two words.
        return cls(runs[codes[1:-1] != 32], np.cumsum(np.diff(np.flatnonzero(codes == 32)) - 1))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    def of(self, words: np.ndarray) -> Spellings:
        """The spellings of these words only, in the given order."""
        sizes = self.sizes[words]
        ends = np.cumsum(sizes)
        return Spellings(self.runs[np.arange(sizes.sum()) + np.repeat(self.ends[words] - ends, sizes)], ends)

    def mean(self, vectors: np.ndarray) -> np.ndarray:
        """Mean vector of each word's runs."""
        if not len(self.ends):
            return np.zeros((0, vectors.shape[1]), dtype=np.float32)
        return np.add.reduceat(vectors[self.runs], self.ends - self.sizes) / self.sizes[:, None].astype(np.float32)


@dataclass
class Words:
    """The words of some texts in order: the number of each, its place among the distinct ones, and their spellings."""

    numbers: np.ndarray
    places: np.ndarray
    spellings: Spellings

    def of(self, chosen: np.ndarray) -> Words:
        kinds, places = np.unique(self.places[chosen], return_inverse=True)
        return Words(self.numbers[chosen], places, self.spellings.of(kinds))


class Network:
    """The weights by name, the forward pass, and the gradients of the loss."""

    def __init__(self, word_odds: np.ndarray, run_odds: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (random.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {"words": normal(len(word_odds), INPUTS, scale=0.05), "runs": normal(len(run_odds), INPUTS, scale=0.05)}
        self.weights["words"][:, 0] = word_odds
        self.weights["runs"][:, 0] = run_odds
        for way in ("on", "back"):
            self.weights[f"{way}_in"] = normal(INPUTS, 3 * STATES, scale=0.4)
            self.weights[f"{way}_state"] = normal(STATES, 3 * STATES, scale=0.3)
            self.weights[f"{way}_bias"] = np.zeros(3 * STATES, dtype=np.float32)
        self.weights |= {"attend": normal(2 * STATES, 1, scale=0.3), "out": normal(2 * STATES, 1, scale=0.3),
                         "offset": np.zeros(1, dtype=np.float32)}

    def inputs(self, words: Words) -> np.ndarray:
        """Vector of each word, and zeros for padding at the end."""
        both = self.weights["words"][words.numbers] + words.spellings.mean(self.weights["runs"])[words.places]
        return np.concatenate([both, np.zeros((1, INPUTS), dtype=np.float32)])

    def _states(self, way: str, inputs: np.ndarray, places: np.ndarray, trace: list | None) -> np.ndarray:
        """The gated recurrent unit's state after each step, in the order of the words."""
        fed = inputs @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        state = np.zeros((places.shape[1], STATES), dtype=np.float32)
        states = np.empty((len(places), *state.shape), dtype=np.float32)
        for t in range(len(places)) if way == "on" else range(len(places) - 1, -1, -1):
            x, h = fed[places[t]], state @ self.weights[f"{way}_state"]
            gates = _logistic(x[:, :2 * STATES] + h[:, :2 * STATES])
            keep, reset = gates[:, :STATES], gates[:, STATES:]
            new = np.tanh(x[:, 2 * STATES:] + reset * h[:, 2 * STATES:])
            if trace is not None:
                trace.append((t, state, h, keep, reset, new))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def scores(self, inputs: np.ndarray, places: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Log odds that each window is toxic."""
        steps = {way: [] if trace is not None else None for way in ("on", "back")}
        states = np.concatenate([self._states(way, inputs, places, steps[way]) for way in ("on", "back")], axis=2)
        there = places < len(inputs) - 1
        focus = np.exp(np.clip((states @ self.weights["attend"])[:, :, 0], -15, 15)) * there
        focus /= focus.sum(axis=0) + np.float32(1e-9)
        pooled = np.einsum("tn,tnh->nh", focus, states)
        if trace is not None:
            trace.update(steps=steps, states=states, focus=focus, pooled=pooled)
        return (pooled @ self.weights["out"])[:, 0] + self.weights["offset"]

    def gradients(self, words: Words, places: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss, one window per label."""
        inputs, trace = self.inputs(words), {}
        wrong = ((sigmoid(self.scores(inputs, places, trace)) - labels) / len(labels)).astype(np.float32)[:, None]
        states, focus, pooled = trace["states"], trace["focus"], trace["pooled"]
        found = {"out": pooled.T @ wrong, "offset": wrong.sum(axis=0)}
        d_pooled = wrong @ self.weights["out"].T
        d_focus = np.einsum("tnh,nh->tn", states, d_pooled)
        d_attend = focus * (d_focus - (focus * d_focus).sum(axis=0))
        found["attend"] = np.einsum("tnh,tn->h", states, d_attend)[:, None]
        d_states = focus[:, :, None] * d_pooled + d_attend[:, :, None] * self.weights["attend"][:, 0]
        d_inputs = np.zeros_like(inputs)
        for k, way in enumerate(("on", "back")):
            recurrent = self.weights[f"{way}_state"]
            d_fed = np.zeros((len(inputs), 3 * STATES), dtype=np.float32)
            d_recurrent, carried = np.zeros_like(recurrent), np.zeros_like(pooled[:, :STATES])
            for t, state, h, keep, reset, new in reversed(trace["steps"][way]):
                d_state = d_states[t, :, k * STATES:(k + 1) * STATES] + carried
                d_new = d_state * (1 - keep) * (1 - new * new)
                d_keep = d_state * (state - new) * keep * (1 - keep)
                d_reset = d_new * h[:, 2 * STATES:] * reset * (1 - reset)
                d_h = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
                np.add.at(d_fed, places[t], np.concatenate([d_keep, d_reset, d_new], axis=1))
                d_recurrent += state.T @ d_h
                carried = d_state * keep + d_h @ recurrent.T
            found |= {f"{way}_state": d_recurrent, f"{way}_in": inputs.T @ d_fed, f"{way}_bias": d_fed.sum(axis=0)}
            d_inputs += d_fed @ self.weights[f"{way}_in"].T
        sizes = words.spellings.sizes
        d_spellings = np.zeros((len(sizes), INPUTS), dtype=np.float32)
        np.add.at(d_spellings, words.places, d_inputs[:-1])
        d_runs = np.repeat(d_spellings / sizes[:, None], sizes, axis=0)
        for name, numbers, slopes in (("words", words.numbers, d_inputs[:-1]), ("runs", words.spellings.runs, d_runs)):
            found[name] = np.zeros_like(self.weights[name])
            np.add.at(found[name], numbers, slopes)
        return found


@dataclass
class ToxicityModel:
    """The vocabularies, the network and the calibration of a text's highest window."""

    words: Vocabulary
    runs: Vocabulary
    network: Network
    calibration: np.ndarray

    def read(self, hashes: np.ndarray, places: np.ndarray, spellings: Spellings) -> Words:
        return Words(self.words.numbers(hashes), places, Spellings(self.runs.numbers(spellings.runs), spellings.ends))

    def highest(self, texts: list[str], hasher: WordHasher, together: int = 4096) -> tuple[np.ndarray, np.ndarray]:
        """The highest window score of each text, and its number of windows."""
        sizes, *found = _hashed(texts, hasher)
        inputs, (owner, starts), ends = self.network.inputs(self.read(*found)), _windows(sizes), np.cumsum(sizes)
        scores = [self.network.scores(inputs, _places(starts[i:i + together], ends[owner[i:i + together]], len(inputs) - 1))
                  for i in range(0, len(owner), together)]
        count = np.bincount(owner, minlength=len(texts))
        return np.maximum.reduceat(np.concatenate(scores), np.cumsum(count) - count), count

    def probability(self, texts: list[str], hasher: WordHasher) -> np.ndarray:
        return sigmoid(_with_length(*self.highest(texts, hasher)) @ self.calibration)


def _hashed(texts: list[str], hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, Spellings]:
    """Number of words in each text; then the hash of each word, its place among the distinct ones, and their spellings."""
    data, ends = joined(texts)
    # Punctuation would make other words of the same ones.
    data = data.translate(PLAIN)
    starts, hashes = hasher.hashes(data)
    sizes = np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(texts))
    _, first, places = np.unique(hashes, return_index=True, return_inverse=True)
    words = data.split()
    return sizes, hashes, places, Spellings.read([words[i] for i in first])


#: ASCII letters in lower case; ASCII punctuation counts as white space.
PLAIN = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def _with_length(highest: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(highest)), np.clip(highest, -20, 20), np.log(windows)])


def _informative(hashes: np.ndarray, owner: np.ndarray, labels: np.ndarray, most: int) -> tuple[Vocabulary, np.ndarray]:
    """The ``most`` hashes that tell the labels apart best, with log odds; number 0 is for all others."""
    pairs = np.unique(np.column_stack([hashes.view(np.int64), owner]), axis=0)
    found, at = np.unique(pairs[:, 0].view(np.uint64), return_inverse=True)
    toxic, total = np.bincount(at, labels[pairs[:, 1]]), np.bincount(at)
    odds = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((total - toxic + 0.5) / ((1 - labels).sum() + 1))
    weight = np.where(total >= 3, np.abs(odds) * np.sqrt(total), 0)
    best = np.sort(np.argsort(-weight, kind="stable")[:most])
    return Vocabulary(found[best]), np.concatenate([[0], odds[best]]).astype(np.float32) / 2


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3000, max_chars: int = 8000,
        vocabulary: int = 4000, rounds: int = 7, batch: int = 64, rate: float = 0.01) -> ToxicityModel | None:
    """Train on up to ``per_class`` labelled texts of each class with at most ``max_chars`` characters.

    One text in five calibrates the result, which is then shifted from the
    share of toxic texts in the sample to that among all labels. None when
    either class has under five texts.
    """
    sample = labelled_sample(documents, labels, label, per_class, max_chars)
    targets = np.array([value for _, value in sample], dtype=float)
    if min(targets.sum(), len(targets) - targets.sum()) < 5:
        return None
    order = np.random.default_rng(4).permutation(len(sample))
    held, used = order[::5], np.delete(order, np.s_[::5])
    hasher, texts = WordHasher(), [sample[i][0] for i in used]
    sizes, hashes, places, spellings = _hashed(texts, hasher)
    owner = np.repeat(np.arange(len(texts)), sizes)
    word_list, word_odds = _informative(hashes, owner, targets[used], vocabulary)
    places_in_texts = np.unique(np.column_stack([owner, places]), axis=0)
    spelt = spellings.of(places_in_texts[:, 1])
    run_list, run_odds = _informative(spelt.runs, np.repeat(places_in_texts[:, 0], spelt.sizes), targets[used], vocabulary)
    network = Network(word_odds, run_odds)
    model = ToxicityModel(word_list, run_list, network, np.array([0.0, 1.0, 0.0]))
    _train(network, model.read(hashes, places, spellings), sizes, targets[used], rounds, batch, rate)
    checked = [model.highest(part, hasher) for part in batches([sample[i][0] for i in held])]
    features = _with_length(*(np.concatenate(x) for x in zip(*checked)))
    model.calibration = fit_logistic(features, targets[held], penalty=0.1)
    toxic, clean = labels.agg(*[F.count(F.when(F.col(label) == value, 1)) for value in (1, 0)]).first()
    model.calibration[0] += np.log(toxic / clean) - np.log(targets.sum() / (len(targets) - targets.sum()))
    return model


def _train(network: Network, words: Words, sizes: np.ndarray, labels: np.ndarray,
           rounds: int, batch: int, rate: float) -> None:
    """Adam steps over one window per text, chosen anew in every round."""
    (owner, starts), ends, random = _windows(sizes), np.cumsum(sizes), np.random.default_rng(6)
    places = _places(starts, ends[owner], len(words.numbers))
    first = np.cumsum(np.bincount(owner, minlength=len(sizes))) - np.bincount(owner, minlength=len(sizes))
    moments = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in network.weights.items()}
    step = 0
    for turn in range(rounds):
        inputs = network.inputs(words)
        score = network.scores(inputs, places) if turn else inputs[places][:, :, 0].max(axis=0)
        chosen = np.lexsort((-score, owner))[first]
        order = random.permutation(len(sizes))
        for part in (order[i:i + batch] for i in range(0, len(order), batch)):
            step += 1
            used, local = np.unique(places[:, chosen[part]], return_inverse=True)
            shown = words.of(used[used < len(words.numbers)])
            shown.numbers[random.random(len(shown.numbers)) < UNKNOWN] = 0
            slopes = network.gradients(shown, local.reshape(WINDOW, -1), labels[part])
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                scale = np.sqrt(square / (1 - 0.999 ** step)) + 1e-8
                network.weights[name] -= (rate * mean / (1 - 0.9 ** step) / scale).astype(np.float32)


def score(text: str | Column, model: ToxicityModel | None) -> Column:
    """Probability that a text is toxic, over all of its windows; null counts as empty, and 0 without a model."""
    if model is None:
        return F.lit(0.0)

    def run(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = WordHasher()
        for texts in series:
            found = [model.probability(part, hasher) for part in batches(texts)]
            yield pd.Series(np.concatenate([np.zeros(0), *found]))

    return F.pandas_udf(run, "double")(text)
