"""Byte-pair encoding by speculation: propose the longest tokens, check neighbours, merge only where that fails.

A sequence of tokens is the encoding of a word exactly when every token
encodes to itself and every two adjacent tokens, joined, encode to these two.
So each distinct word is first cut greedily into the longest known tokens, all
words of a batch at once get their adjacent pairs checked against a sorted
table of verdicts, and only words with an incompatible pair go through the
merges in order of rank. A pair's verdict is worked out once per task. Very long
words, which hardly ever pass, are merged at once, with their pairs in a heap.

The vocabulary is prepared once, where the job starts, and sent to the workers.

Supports vocabularies in the JSON format of the ``tokenizers`` library with
the model kind, normalisers and splitting of ``word`` style vocabularies:
composed, lower-cased text, white space dropped, byte-level symbols and a mark
at the end of a word. Decoding joins the tokens' strings with spaces, as the
library does for vocabularies without a decoder.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from puntuale.llm.words import batches

WORD_END = "</w>"
#: Words of more bytes are merged one by one.
LONG_WORD = 1000
ENCODED = "n_tokens long, ids binary, decoded string"
DIGEST = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the code points from 256 on.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAC + 1), *range(0xAE, 0xFF + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The JSON text of a vocabulary, from any file system that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


class Lookup:
    """A sorted array of keys with a value each."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.values = keys[order], values[order]

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        """Values of the keys, ``default`` for those absent."""
        if not len(self.keys):
            return np.full(keys.shape, default)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], default)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys in ascending order, none of them present."""
        at = np.searchsorted(self.keys, keys)
        self.keys, self.values = np.insert(self.keys, at, keys), np.insert(self.values, at, values)


class WordCoder:
    """Encodes many words at once. Words are rows of a grid of symbol ids, padded with -1."""

    def __init__(self, ids: dict[str, int], merges: list):
        symbols = byte_symbols()
        self.plain = np.array([ids.get(s, -1) for s in symbols])
        self.final = np.array([ids.get(s + WORD_END, -1) for s in symbols])
        self.rules = [m if isinstance(m, list) else m.split(" ") for m in merges]
        rules = np.array([(ids[a], ids[b], ids[a + b]) for a, b in self.rules], dtype=np.int64).reshape(-1, 3)
        self.no_rule = len(rules)
        self.ranks = Lookup(rules[:, 0] << 32 | rules[:, 1], np.arange(self.no_rule))
        self.joined = rules[:, 2]
        self.verdicts = Lookup(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
        self._grow_tree(ids)
        tokens = np.array([*self.letters])
        self.whole = np.zeros(max(ids.values(), default=0) + 1, dtype=bool)
        self.whole[tokens] = self._unchanged(tokens[:, None])

    def _grow_tree(self, ids: dict[str, int]) -> None:
        """The tokens as a prefix tree over symbol ids; ``token_at`` is a node's token or -1."""
        self.letters: dict[int, list[int]] = {}
        edges: dict[int, int] = {}
        token_at = [-1]
        for token, number in ids.items():
            stem = token[:-len(WORD_END)] if token.endswith(WORD_END) and token != WORD_END else token
            spelled = [*stem[:-1], stem[-1] + WORD_END] if stem != token else [*token]
            letters = [ids.get(s, -1) for s in spelled]
            if -1 in letters:
                continue
            self.letters[number] = letters
            node = 0
            for letter in letters:
                key = node << 32 | letter
                node = edges.setdefault(key, len(token_at))
                if node == len(token_at):
                    token_at.append(-1)
            token_at[node] = number
        self.edges = Lookup(np.array([*edges], dtype=np.int64), np.array([*edges.values()], dtype=np.int64))
        self.token_at = np.array(token_at)

    def propose(self, grid: np.ndarray) -> np.ndarray:
        """The longest tokens from left to right."""
        found = np.full(grid.shape, -1, dtype=np.int64)
        grid = np.column_stack([grid, np.full(len(grid), -1)])
        rows = np.flatnonzero(grid[:, 0] >= 0)
        node, at, count = (np.zeros(len(rows), dtype=np.int64) for _ in range(3))
        token, after = np.full(len(rows), -1), np.zeros(len(rows), dtype=np.int64)
        while len(rows):
            symbol = grid[rows, at]
            step = np.where(symbol >= 0, self.edges.get(node << 32 | np.maximum(symbol, 0), -1), -1)
            on = step >= 0
            node, at = np.where(on, step, 0), np.where(on, at + 1, after)
            here = np.where(on, self.token_at[step], -1)
            ends = ~on
            found[rows[ends], count[ends]] = token[ends]
            count[ends] += 1
            token, after = np.where(ends, -1, np.where(here >= 0, here, token)), np.where(here >= 0, at, after)
            left = on | (grid[rows, at] >= 0)
            if not left.all():
                rows, node, at, count, token, after = (x[left] for x in (rows, node, at, count, token, after))
        return found

    def merge(self, grid: np.ndarray) -> np.ndarray:
        """The exact encoding: join the adjacent pair of lowest rank, leftmost of equals, until there is none."""
        def rank(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            found = self.ranks.get(np.maximum(left, 0) << 32 | np.maximum(right, 0), self.no_rule)
            return np.where((left >= 0) & (right >= 0), found, self.no_rule)

        out, rows = np.full(grid.shape, -1, dtype=np.int64), np.arange(len(grid))
        grid = np.column_stack([grid, np.full((len(grid), 2), -1)])
        ranks = rank(grid[:, :-1], grid[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            live = best < self.no_rule
            if not live.all():
                out[rows[~live]] = grid[~live, :out.shape[1]]
                rows, grid, ranks, at, best = rows[live], grid[live], ranks[live], at[live], best[live]
            line = np.arange(len(rows))
            grid[line, at] = self.joined[best]
            columns = np.arange(grid.shape[1])
            shifted = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            grid = np.take_along_axis(grid, shifted, axis=1)
            ranks = np.take_along_axis(ranks, np.minimum(shifted[:, :-1], len(columns) - 2), axis=1)
            ranks[line, at] = rank(grid[line, at], grid[line, at + 1])
            inner = at > 0
            ranks[line[inner], at[inner] - 1] = rank(grid[line[inner], at[inner] - 1], grid[line[inner], at[inner]])
        return out

    def merge_long(self, symbols: list[int]) -> list[int]:
        """As ``merge``, for one word, in a time that hardly grows faster than its length."""
        size = len(symbols)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        pairs = np.array(symbols[:-1], dtype=np.int64) << 32 | np.array(symbols[1:], dtype=np.int64)
        heap = [(rank, at, symbols[at], symbols[at + 1]) for at, rank in enumerate(self.ranks.get(pairs, self.no_rule).tolist())
                if rank < self.no_rule]
        heapq.heapify(heap)
        symbols = [*symbols, -1]
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            gone = after[at]
            if symbols[at] != left or symbols[gone] != right:
                continue
            symbols[at], symbols[gone] = int(self.joined[rank]), -1
            after[at] = following = after[gone]
            if following < size:
                before[following] = at
            for one, other in ((before[at], at), (at, following)):
                if one >= 0 and other < size:
                    rank = int(self.ranks.get(np.array([symbols[one] << 32 | symbols[other]]), self.no_rule)[0])
                    if rank < self.no_rule:
                        heapq.heappush(heap, (rank, one, symbols[one], symbols[other]))
        return [symbol for symbol in symbols if symbol >= 0]

    def _unchanged(self, tokens: np.ndarray) -> np.ndarray:
        """Whether the tokens of each row are what merging their symbols gives."""
        merged = self.merge(_grid([[s for i in row for s in self.letters[i]] for row in tokens.tolist()]))
        merged = np.column_stack([merged, np.full((len(merged), 2), -1)])
        n = tokens.shape[1]
        return (merged[:, :n] == tokens).all(axis=1) & (merged[:, n] < 0)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two adjacent tokens stay as they are when their symbols are merged."""
        keys = left << 32 | right
        known = self.verdicts.get(keys, -1)
        if (known < 0).any():
            new = np.unique(keys[known < 0])
            self.verdicts.add(new, self._unchanged(np.column_stack([new >> 32, new & 0xFFFFFFFF])).astype(np.int64))
            known = self.verdicts.get(keys, 0)
        return known > 0

    def encode(self, grid: np.ndarray) -> np.ndarray:
        """Token ids of each word: the proposal where all its neighbours are compatible, else the exact merges."""
        if grid.shape[1] > LONG_WORD:
            return _grid([self.merge_long(row[row >= 0].tolist()) for row in grid])
        found = self.propose(grid)
        wrong = ((found >= 0) & ~self.whole[found]).any(axis=1) | (found[:, 0] < 0)
        row, column = np.nonzero(found[:, 1:] >= 0)
        wrong[row[~self.compatible(found[row, column], found[row, column + 1])]] = True
        found[wrong] = self.merge(grid[wrong])
        return found


def _grid(rows: list[list[int]]) -> np.ndarray:
    grid = np.full((len(rows), max(map(len, rows), default=1)), -1, dtype=np.int64)
    lengths = np.array([len(r) for r in rows])
    grid[np.arange(grid.shape[1]) < lengths[:, None]] = [i for r in rows for i in r]
    return grid


class Encoder:
    """Encodes texts to token ids and ids back to text; keeps the chunks it has met, up to a bound."""

    def __init__(self, vocabulary: str, max_chunks: int = 300_000):
        spec = json.loads(vocabulary)
        self.coder = WordCoder(spec["model"]["vocab"], spec["model"]["merges"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: token for token, i in [*spec["model"]["vocab"].items(), *self.special.items()]}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = split["pattern"]["Regex"] + r"|\n"
        self.split = regex.compile(self.pattern)
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.max_chunks = max_chunks
        self.chunks: dict[str | tuple[str], tuple[bytes, str]] = {}

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings joined by spaces."""
        return " ".join([self.names[i] for i in ids])

    def _chunks(self, text: str) -> list[str | tuple[str]]:
        """Normalised text split at white space; special tokens stay whole, each in a tuple of its own."""
        parts = self.find_special.split(text) if self.find_special else [text]
        if len(parts) > 1:
            return [c for k, part in enumerate(parts) for c in ([(part,)] if k % 2 else self._plain_chunks(part))]
        return self._plain_chunks(text)

    @staticmethod
    def _plain_chunks(text: str) -> list[str]:
        if not text.isascii():
            # Lower case is taken character by character, so a final sigma is like any other.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        # str.split also splits at four separators that the vocabulary's pattern takes for symbols.
        if any(separator in text for separator in "\x1c\x1d\x1e\x1f"):
            return regex.split(r"\s+", text.lower())
        return text.lower().split()

    def _words(self, text: str) -> list[str]:
        """The words and line ends of normalised text.

        Versions of Unicode differ in the characters that Python does not know; where
        there are any, the library's own tables decide on letters and lower case.
        """
        if all(unicodedata.category(c) != "Cn" for c in set(text)):
            return self.split.findall(text)
        text = normalizers.Lowercase().normalize_str(text.encode("utf-8", "replace").decode())
        return [word for word, _ in pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True).pre_tokenize_str(text)]

    def _learn(self, chunks: list[str], cells: int = 1 << 19) -> None:
        """Encode distinct chunks and remember their ids and decoded tokens."""
        # Words separated by spaces, with a line end after each chunk.
        spelled = " ".join(self._words("\n".join(chunks) + "\n")).encode("utf-8", "replace")
        data = np.frombuffer(spelled, dtype=np.uint8)
        ends = np.append(np.flatnonzero(data == 32), len(data))
        starts = np.concatenate([[0], ends[:-1] + 1])
        closes = data[starts] == 10
        chunk = np.cumsum(closes)[~closes]
        starts, lengths = starts[~closes], (ends - starts)[~closes]
        order = np.argsort(lengths, kind="stable")
        words, ids = [], []
        while len(order):
            width = int(lengths[order[-1]])
            part, order = np.split(order, [max(0, len(order) - max(1, cells // width))])[::-1]
            columns = np.arange(width)
            inside = columns < lengths[part, None]
            letters = data[np.minimum(starts[part, None] + columns, len(data) - 1)]
            last = columns == lengths[part, None] - 1
            found = self.coder.encode(np.where(inside, np.where(last, self.coder.final[letters],
                                                                self.coder.plain[letters]), -1))
            row, column = np.nonzero(found >= 0)
            words.append(part[row])
            ids.append(found[row, column])
        words, ids = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (words, ids))
        order = np.argsort(words, kind="stable")
        ids = ids[order]
        bounds = np.searchsorted(chunk[words[order]], np.arange(len(chunks) + 1)).tolist()
        raw, listed = ids.astype("<u4").tobytes(), ids.tolist()
        for text, start, end in zip(chunks, bounds, bounds[1:]):
            self.chunks[text] = (raw[4 * start:4 * end], self.decode(listed[start:end]))

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Ids, as little-endian unsigned 32-bit integers, and the text decoded from them, of each text."""
        split = [self._chunks(t) for t in texts]
        every = set().union(*split)
        new = every - self.chunks.keys()
        if len(self.chunks) + len(new) > self.max_chunks:
            self.chunks = {c: self.chunks[c] for c in every - new}
        for chunk in (c for c in new if isinstance(c, tuple)):
            i = self.special[chunk[0]]
            self.chunks[chunk] = (i.to_bytes(4, "little"), self.decode([i]))
        self._learn([c for c in new if isinstance(c, str)])
        for chunks in split:
            found = [self.chunks[c] for c in chunks]
            yield b"".join([f[0] for f in found]), " ".join([f[1] for f in found if f[0]])


def encode(text: str | Column, vocabulary: str, digests_only: bool = False) -> Column:
    """A struct per text with ``n_tokens``, the ids and the text decoded from them, or their SHA-256 digests.

    ``vocabulary`` is the JSON text. Null counts as empty, which has no tokens.
    """
    encoder = Encoder(vocabulary)

    def sha256(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    def run(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            rows = []
            for part in batches(texts):
                for ids, decoded in encoder.encode_batch(part):
                    outcome = (sha256(ids), sha256(decoded.encode())) if digests_only else (ids, decoded)
                    rows.append((len(ids) // 4, *outcome))
            names = [column.split()[0] for column in (DIGEST if digests_only else ENCODED).split(", ")]
            yield pd.DataFrame(rows, columns=names)

    return F.pandas_udf(run, DIGEST if digests_only else ENCODED)(text)
