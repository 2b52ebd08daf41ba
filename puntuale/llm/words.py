"""Hashes of the words of many texts at once, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, the finishing step of the SplitMix64 generator."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHasher:
    """Polynomial hashes, modulo 2**64, of words separated by ASCII white space; A-Z count as lower case.

    Prefix sums over a buffer give the hash of any stretch of bytes in two look-ups.
    """

    def __init__(self, piece_bytes: int = 1 << 19):
        self.piece_bytes = piece_bytes
        letters = np.arange(256, dtype=np.uint64)
        letters[65:91] += np.uint64(32)
        self.letters = mixed(letters + np.uint64(1))
        self.white = np.zeros(256, dtype=bool)
        self.white[[9, 10, 11, 12, 13, 32]] = True
        self._powers(piece_bytes)

    def _powers(self, size: int) -> None:
        base, inverse = int(MULTIPLIER), pow(int(MULTIPLIER), -1, 2**64)
        self.up = np.cumprod(np.full(size + 1, base, dtype=np.uint64))
        self.down = np.cumprod(np.full(size + 1, inverse, dtype=np.uint64))

    def _piece(self, data: np.ndarray, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(data) >= len(self.up):
            self._powers(2 * len(data))
        white = self.white[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], white, [True]]).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(self.letters[data] * self.up[:len(data)])])
        upto = np.minimum(ends, starts + prefix) if prefix else ends
        return starts, ends, mixed((sums[upto] - sums[starts]) * self.down[starts])

    def hashes(self, data: bytes, prefix: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Start of each word in the buffer, and its hash or that of its first ``prefix`` bytes."""
        buffer = np.frombuffer(data, dtype=np.uint8)
        starts, found, at = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)], 0
        while at < len(buffer):
            end = min(len(buffer), at + self.piece_bytes)
            while end < len(buffer) and not self.white[buffer[end]]:
                end += 1
            first, _, words = self._piece(buffer[at:end], prefix)
            starts.append(first + at)
            found.append(words)
            at = end
        return np.concatenate(starts), np.concatenate(found)


def batches(texts: Iterable[str | None], max_chars: int = 1 << 20, max_texts: int = 4096) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded length and size; null counts as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= max_chars or len(part) >= max_texts:
            yield part
            part, size = [], 0
    if part:
        yield part


def joined(texts: list[str]) -> tuple[bytes, np.ndarray]:
    """The texts as one buffer with a line end after each, and where each of them ends."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    return b"\n".join([*encoded, b""]), np.cumsum([len(e) + 1 for e in encoded])
