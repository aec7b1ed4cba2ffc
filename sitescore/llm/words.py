"""Vectorised word hashing over Arrow string arrays.

A word is a maximal run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``). Texts are hashed straight from Arrow's character buffer, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The characters that separate words, for Spark's trim functions.
WHITE_SPACE = " \t\n\x0b\f\r"
#: The same rule as a pattern for Spark's (Java) regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _random(n: int, seed: int) -> np.ndarray:
    """n fixed 64-bit values that look random."""
    return _mix((np.arange(1, n + 1, dtype=_U) + _U(seed << 32)) * _U(0x9E3779B97F4A7C15))


_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE = _random(256, 1) | _U(1)
_BYTE[_SPACE] = 0
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]


def slices(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of an array of texts, each of about max_bytes or one text, with their first index."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the index of each text's first word (one more entry closes the last).

    texts comes from :func:`slices`. With fold_case, A-Z hash like a-z.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(ends[-1] - ends[0])
    if not size:
        return np.zeros(0, _U), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    space = _SPACE[data]
    opens = np.ones(size, bool)
    opens[1:] = space[:-1]
    opens[ends[:-1][ends[:-1] < size]] = True
    starts = np.flatnonzero(opens & ~space)
    if not len(starts):
        return np.zeros(0, _U), np.zeros(len(texts) + 1, np.int64)
    lengths = np.diff(np.append(starts, size))
    place = np.arange(starts[0], size) - np.repeat(starts, lengths)
    values = (_FOLDED if fold_case else _BYTE)[data[starts[0] :]] * (_random(int(lengths.max()), 2) | _U(1))[place]
    return _mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, ends)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _mix(a * _U(0x9E3779B97F4A7C15) + b)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n consecutive words, made by doubling: two hashed halves name a whole.

    Runs across two texts are included; callers leave them out by position.
    """
    if len(words) < n:
        return np.zeros(0, _U)
    have, out = 1, words
    while have < n:
        step = min(have, n - have)
        out = _pair(out[: len(out) - step], out[step:])
        have += step
    return out


def local_positions(first: np.ndarray) -> np.ndarray:
    """For each word, its position in its own text."""
    return np.arange(first[-1] - first[0]) - np.repeat(first[:-1] - first[0], np.diff(first))
