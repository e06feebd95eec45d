"""Hashed word shingles of whole texts, computed with numpy over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
#: Bytes hashed at a time; bounds the scratch arrays however long a text is.
PIECE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over their range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A hash value per byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        _POWERS["up"], _POWERS["down"] = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    return _POWERS["up"], _POWERS["down"]


def _cut(data: np.ndarray, start: int) -> int:
    """End of a piece from ``start``: at white space, or the end of the data."""
    end = start + PIECE_BYTES
    while end < len(data):
        ahead = _IS_SPACE[data[end : end + 4096]]
        if ahead.any():
            return end + int(ahead.argmax())
        end += 4096
    return len(data)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in UTF-8 bytes; A-Z count as a-z."""
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    at = 0
    while at < len(data):
        end = _cut(data, at)
        piece = data[at:end]
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = ~_IS_SPACE[piece]
        turns = np.diff(inside)
        first, last = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        up, down = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUES[piece] * up[: len(piece)], out=sums[1:])
        starts.append(first + at)
        hashes.append(mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64)))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: Iterable[bytes | None], words: int):
    """For each text, the sorted distinct hashes of its ``words``-word shingles.

    A text with fewer words gives one shingle of all of them; a text without
    words, or a missing one, gives an empty set.
    """
    batch: list[bytes] = []
    size = 0
    for text in texts:
        batch.append(text or b"")
        size += len(batch[-1])
        if size >= PIECE_BYTES:
            yield from _sets(batch, words)
            batch, size = [], 0
    yield from _sets(batch, words)


def _sets(texts: list[bytes], words: int):
    starts, hashes = word_hashes(np.frombuffer(b" ".join(texts), np.uint8))
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled += hashes[k : k + len(rolled)] * np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
    rolled = mix(rolled)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            found = np.sort(rolled[a : b - words + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            factors = np.array([pow(0xA0761D6478BD642F, k + 2, 1 << 64) for k in range(b - a)], np.uint64)
            yield mix((hashes[a:b] * factors).sum(dtype=np.uint64, keepdims=True))
        else:
            yield np.empty(0, np.uint64)
