"""Hashed character n-gram counts of texts, computed for a whole batch at a time."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Buckets into which the n-grams are hashed.
BITS = 14
BUCKETS = 1 << BITS
#: Bytes in an n-gram.
WIDTH = 4


def hashed_ngrams(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts, one text after the other, and how many each text has.

    A text is framed by blanks, so that even an empty one has a few n-grams.
    """
    data = [b"  " + t.encode("utf-8", "surrogatepass") + b"  " for t in texts]
    lengths = np.array([len(d) - WIDTH + 1 for d in data], dtype=np.int64)
    if not data:
        return np.empty(0, np.int64), lengths
    joined = np.frombuffer(b"".join(data), np.uint8).astype(np.uint32)
    grams = joined[:-3] | joined[1:-2] << 8 | joined[2:-1] << 16 | joined[3:] << 24
    inside = np.ones(len(grams) + WIDTH - 1, dtype=bool)
    ends = np.cumsum(lengths + WIDTH - 1)
    for back in range(1, WIDTH):
        inside[ends - back] = False
    grams = grams[inside[:len(grams)]] * np.uint32(2654435761)
    return (grams >> np.uint32(32 - BITS)).astype(np.int64), lengths


def sums_by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each text's share of ``values`` (rows of numbers per n-gram, or single numbers)."""
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    return np.add.reduceat(values, starts, axis=0) if len(lengths) else values[:0]
