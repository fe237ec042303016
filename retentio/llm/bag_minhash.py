"""Weighted MinHash signatures of word shingles (BagMinHash), in NumPy.

A text is the multiset of its five-word shingles.  Every unit of weight of
every shingle owns a Poisson process of points in time; each point picks one
component of the signature, and a component keeps its earliest point.  Two
texts agree in a component with a probability equal to their weighted Jaccard
similarity (sum of smaller counts over sum of larger counts), without bias.

The processes are hierarchical: the weight axis is cut at 1, 2, 4, 8, ...,
each interval has one process whose rate is its width, and a point at a height
above the shingle's count is thinned out.  A shingle that occurs w times thus
costs O(log w) processes, and a process stops as soon as its next point comes
later than every component's earliest one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from retentio.llm.common import plain_words

WORDS = 5
#: Words hashed at a time, which bounds the memory that a very long text needs.
BLOCK = 200_000

_rng = np.random.default_rng(20_240_229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept up to the longest block seen."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def _block_hashes(words: Sequence[bytes], size: int) -> np.ndarray:
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _power(_BASE, len(data)), dtype=np.uint64)))
    first, last = starts[: len(starts) - size + 1], ends[size - 1 :]
    return mix((sums[last] - sums[first]) * _power(_INVERSE, len(data))[first])


def shingles(words: Sequence[bytes], size: int = WORDS) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` words; one hash of all words if there are fewer, none if there are none."""
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    return np.concatenate([
        _block_hashes(words[i : i + BLOCK + size - 1], size) for i in range(0, len(words) - size + 1, BLOCK)
    ])


def counted(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``x``, sorted, and how often each occurs."""
    return np.unique(x, return_counts=True)


def shared(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two counted shingle arrays; 1 if both are empty."""
    (x, n), (y, m) = a, b
    if not len(x) or not len(y):
        return float(len(x) == len(y))
    at = np.minimum(np.searchsorted(x, y), len(x) - 1)
    both = int(np.minimum(n[at], m)[x[at] == y].sum())
    return both / (int(n.sum()) + int(m.sum()) - both)


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle arrays; 1 if both are empty."""
    return shared(counted(a), counted(b))


def signatures(texts: Sequence[np.ndarray], components: int) -> np.ndarray:
    """One row of ``components`` 32-bit values per shingle array; texts without shingles get zeros."""
    doc, key, top, low, rate = [], [], [], [], []
    for i, x in enumerate(texts):
        if not len(x):
            continue
        values, counts = np.unique(x, return_counts=True)
        floor = np.zeros(len(values), np.int64)
        width = np.ones(len(values), np.int64)
        level = 0
        while len(values):
            doc.append(np.full(len(values), i))
            key.append(mix(values + np.uint64(level * 0xD1342543DE82EF95 % 2**64)))
            top.append(counts), low.append(floor), rate.append(width)
            more = counts > floor + width
            values, counts, floor = values[more], counts[more], (floor + width)[more]
            width, level = floor.copy(), level + 1
    out = np.full(len(texts) * components, np.iinfo(np.uint64).max, np.uint64)
    if doc:
        doc, key, top, low, rate = map(np.concatenate, (doc, key, top, low, rate))
        time, step = np.zeros(len(doc)), 0
        while len(doc):
            step += 1
            a = mix(key + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
            b = mix(a)
            time = time - np.log(((a >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / rate
            height = low + ((b >> np.uint64(32)).astype(np.float64) * rate / 2.0**32).astype(np.int64)
            # Times are positive, so the bits of their 32-bit floats sort as they do; the point's own hash follows.
            point = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | a >> np.uint64(32)
            at = doc * components + (b & np.uint64(0xFFFFFFFF)).astype(np.int64) % components
            hit = height < top
            np.minimum.at(out, at[hit], point[hit])
            latest = out.reshape(len(texts), components).max(axis=1)
            on = point < latest[doc]
            doc, key, top, low, rate, time = (v[on] for v in (doc, key, top, low, rate, time))
    out[out == np.iinfo(np.uint64).max] = 0
    return (out & np.uint64(0xFFFFFFFF)).reshape(len(texts), components).astype(np.uint32)


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """Hash every ``rows`` components of each signature together with the band's number."""
    n, m = signature.shape
    parts = signature.astype(np.uint64).reshape(n, m // rows, rows)
    out = np.broadcast_to(mix(np.arange(1, m // rows + 1, dtype=np.uint64)), (n, m // rows)).copy()
    for k in range(rows):
        out = mix(out ^ parts[:, :, k] * np.uint64(0x9E3779B97F4A7C15))
    return out.view(np.int64)


def text_shingles(text: str | None) -> np.ndarray:
    return shingles(plain_words(text))
