"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

Words are runs of characters other than the six ASCII blanks, with A-Z in
lower case.  Hashes are the same on every machine.
"""

from __future__ import annotations

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


_BYTE = mix(np.arange(1, 257, dtype=_U) * _BASE)
_POWERS = [np.ones(1, _U)]


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (kept up to a fixed size)."""
    if len(_POWERS[0]) < min(n, 4096):
        _POWERS[0] = np.concatenate([[_U(1)], np.cumprod(np.full(4095, _BASE, _U))])
    if n <= 4096:
        return _POWERS[0]
    return np.concatenate([[_U(1)], np.cumprod(np.full(n - 1, _BASE, _U))])


def words_of(data: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes in a row, where each word begins, and the words before each text (and in all)."""
    raw = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    blank = _BLANK[raw]
    first = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)) + 1)
    return raw, first, np.searchsorted(first, np.append(0, ends))


def hash_words(raw: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each word, of its bytes as they are."""
    if not len(first):
        return np.zeros(0, _U)
    start = np.zeros(len(raw), np.int64)
    start[first] = first
    blank = _BLANK[raw]
    place = np.arange(len(raw)) - np.maximum.accumulate(start)
    place[blank] = 0
    value = _BYTE[raw] * _powers(int(place.max()) + 1)[place]
    value[blank] = 0
    return mix(np.add.reduceat(value, first))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, and where each text's words begin (and the end)."""
    raw, first, starts = words_of([(t or "").encode().lower() for t in texts])
    return hash_words(raw, first), starts


def window_hashes(words: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words; a text with fewer words is one run.

    Returns the hashes and where each text's hashes begin (and the end).
    """
    count = np.diff(starts)
    full = np.zeros(len(words), _U)
    for k in range(n):
        full[:max(len(words) - k, 0)] += words[k:] * _POWERS_OF_PLACE[k]
    keep = np.zeros(len(words) + 1, np.int64)
    runs = np.maximum(count - n + 1, (count > 0).astype(np.int64))
    np.add.at(keep, starts[:-1], runs > 0)
    np.add.at(keep, starts[:-1] + runs, -(runs > 0).astype(np.int64))
    keep = np.cumsum(keep)[:-1] > 0
    for d in np.flatnonzero((count > 0) & (count < n)):
        a, b = starts[d], starts[d + 1]
        full[a] = (words[a:b] * _POWERS_OF_PLACE[:b - a]).sum(dtype=_U) + _U(b - a)
    return mix(full[keep]), np.append(0, np.cumsum(runs))


_POWERS_OF_PLACE = mix(np.arange(1001, 1065, dtype=_U))


def shingle_sets(texts: list[str | None], n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of distinct ``n``-word shingles: sorted hashes, and where each set begins."""
    h, at = window_hashes(*word_hashes(texts), n)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        h[a:b].sort()
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    new[at[:-1][at[:-1] < len(h)]] = True
    return h[new], np.append(0, np.cumsum(new))[at]
