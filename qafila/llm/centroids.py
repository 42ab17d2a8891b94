"""Sums over all subtrees of a forest by centroid decomposition."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def _trees(nodes: Iterable[int], parent: list[int]) -> list[list[int]]:
    """The nodes, which come after their parents, by tree."""
    top: dict[int, int] = {}
    trees: dict[int, list[int]] = {}
    for node in nodes:
        above = parent[node]
        top[node] = own = node if above < 0 else top[above]
        trees.setdefault(own, []).append(node)
    return list(trees.values())


def subtree_sums(parent: list[int], values: np.ndarray) -> np.ndarray:
    """Per node, the sum of the rows of ``values`` over itself and all nodes below it.

    ``parent`` gives each node's parent, which must come before it, or -1. A tree is cut above its
    centroid, the lowest node with at least half of the tree below it. The part that comes off is summed,
    and its sum is added to the nodes on the path from the cut to the top. The rest and the
    subtrees below the centroid are cut in the same way, so that a chain of n nodes takes log n rounds.
    """
    parent, sums = list(parent), values.copy()
    size = [1] * len(parent)
    open_trees = _trees(range(len(parent)), parent)
    while open_trees:
        nodes = open_trees.pop()
        if len(nodes) == 1:
            continue
        for node in nodes:
            size[node] = 1
        for node in reversed(nodes):
            if parent[node] >= 0:
                size[parent[node]] += size[node]
        centroid = next(node for node in reversed(nodes) if 2 * size[node] >= len(nodes))
        above, parent[centroid] = parent[centroid], -1
        for tree in _trees(nodes, parent):
            if tree[0] != centroid:
                open_trees.append(tree)
                continue
            total = values[tree].sum(axis=0)
            sums[centroid] += total - values[centroid]
            while above >= 0:
                sums[above] += total
                above = parent[above]
            for node in tree:
                if parent[node] == centroid:
                    parent[node] = -1
            open_trees += _trees(tree[1:], parent)
    return sums
