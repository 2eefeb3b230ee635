"""Word-shingle sets and MinHash signatures of whole texts, in numpy.

Words are the runs of bytes between ASCII white space, with A-Z lower-cased. A
text's set holds the 64-bit hashes of its distinct five-word shingles; a text
with fewer words has its whole word sequence as its one shingle, and a text
without words has an empty set.

All shingles of a group of texts are hashed at once: a polynomial prefix hash
over the bytes gives the hash of any byte range by one subtraction.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GROUP_BYTES = 1 << 20
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size + size // 4, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start up to each end."""
    up, down = _power_tables(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def _group_sets(words: list[bytes]) -> list[np.ndarray]:
    """Shingle sets of non-empty texts whose words are joined by one space."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    sizes = np.array([w.count(b" ") + 1 for w in words])
    last = np.cumsum(sizes)
    first = last - sizes
    counts = np.maximum(sizes - WIDTH + 1, 1)
    stops = np.cumsum(counts)
    at = np.arange(stops[-1]) + np.repeat(first - (stops - counts), counts)
    until = np.minimum(at + WIDTH, np.repeat(last, counts)) - 1
    hashes = hash_ranges(data, starts[at], ends[until])
    return [np.unique(hashes[b - n : b]) for b, n in zip(stops, counts)]


def shingle_sets(texts) -> list[np.ndarray]:
    """Sorted distinct shingle hashes (uint64) of each text; null counts as empty."""
    words = [b" ".join(t.encode("utf-8", "surrogatepass").lower().split()) if t else b"" for t in texts]
    out: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(words)
    group: list[int] = []
    size = 0
    for i, w in enumerate(words):
        if w:
            group.append(i)
            size += len(w)
        if group and (size >= _GROUP_BYTES or i == len(words) - 1):
            for k, found in zip(group, _group_sets([words[k] for k in group])):
                out[k] = found
            group, size = [], 0
    if group:
        for k, found in zip(group, _group_sets([words[k] for k in group])):
            out[k] = found
    return out


class MinHasher:
    """``size`` minimum hashes of a shingle set, each under its own permutation."""

    def __init__(self, size: int, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.size = size
        self._xor = rng.integers(0, 1 << 32, size, dtype=np.uint32)[:, None]
        self._odd = (rng.integers(0, 1 << 32, size, dtype=np.uint32) | np.uint32(1))[:, None]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Signature (uint32) of a non-empty set."""
        low = np.full(self.size, 0xFFFFFFFF, np.uint32)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for i in range(0, len(short), 1024):
            np.minimum(low, ((short[i : i + 1024] ^ self._xor) * self._odd).min(axis=1), out=low)
        return low
