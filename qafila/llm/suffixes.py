"""Sorted suffixes of word sequences: ranks of ever longer runs of words, and the prefixes that suffixes share."""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count

import numpy as np


def number_words(texts: list[list[bytes]], apart: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words as numbers, one text after the other, and the place where each text starts.

    Equal words have equal numbers, or only within a text if the texts are kept ``apart``. An end mark
    that equals nothing follows each text.
    """
    parts, following = [np.empty(0, np.int64)], count()
    number = defaultdict(following.__next__)
    for i, words in enumerate(texts):
        if apart:
            number = defaultdict(following.__next__)
        parts.append(np.fromiter(map(number.__getitem__, chain(words, [i])), np.int64, len(words) + 1))
    lengths = np.fromiter(map(len, parts[1:]), np.int64, len(texts))
    return np.concatenate(parts), np.cumsum(lengths) - lengths


def prefix_ranks(words: np.ndarray, longest: int | None = None) -> list[np.ndarray]:
    """Per place, the ranks of the 1, 2, 4, ... words that start there; equal runs share a rank.

    A rank is the number of places with smaller runs, so later ranks refine earlier ones.
    It ends when all ranks differ or the runs have ``longest`` words. ``words`` are numbers from 0
    without large gaps.
    """
    counts = np.bincount(words)
    ranks = [(np.cumsum(counts) - counts)[words]]
    shared, width = np.flatnonzero(counts[words] > 1), 1
    while len(shared) and (longest is None or width < longest):
        rank, after = ranks[-1], shared + width
        follow = np.where(after < len(words), rank[np.minimum(after, len(words) - 1)] + 1, 0)
        key = rank[shared] << 32 | follow
        order = np.argsort(key)
        key, shared = key[order], shared[order]
        place = np.arange(len(key))
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        new_rank = np.concatenate([[True], key[1:] >> 32 != key[:-1] >> 32])
        run, group = (np.maximum.accumulate(np.where(new, place, 0)) for new in (new_key, new_rank))
        finer = rank.copy()
        finer[shared] += run - group
        ranks.append(finer)
        alone = new_key & np.concatenate([new_key[1:], [True]])
        shared, width = shared[~alone], 2 * width
    return ranks


def shared_prefix(ranks: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words the suffixes from the places ``one`` and ``other`` have in common."""
    length = np.zeros(len(one), np.int64)
    for level in reversed(range(len(ranks))):
        length += (ranks[level][one + length] == ranks[level][other + length]).astype(np.int64) << level
    return length
