"""Tries as balanced parentheses.

A trie of sorted sequences is written as one opening and one closing parenthesis per node, in preorder. The
excess is the number of open parentheses at each place. A node's subtree ends where the excess first falls
below the node's own; minima of blocks of the excess, and of blocks of those, lead there in few steps. Nodes
are numbered in preorder from 0, the root, so a subtree is a range of numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Places, or minima of the level below, that one minimum covers.
BLOCK = 16


@dataclass
class Trie:
    depth: np.ndarray
    parent: np.ndarray  # -1 for the root
    stop: np.ndarray  # the number after the last of the node's subtree
    leaf: np.ndarray
    end: np.ndarray  # for each sequence the node it ends at
    opened_by: np.ndarray  # for each node the first sequence through it

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each node the sum of the values of its subtree."""
        running = np.concatenate([[0], np.cumsum(values)])
        return running[self.stop] - running[:-1]

    def path(self, node: int) -> list[int]:
        """The nodes from the root to this one."""
        found = [node]
        while found[-1]:
            found.append(int(self.parent[found[-1]]))
        return found[::-1]


def build_trie(lengths: np.ndarray, items: np.ndarray) -> Trie:
    """The trie of at least one sequence. ``items`` holds the sequences' rows, one sequence after the other.

    Equal prefixes must be neighbours, and a sequence must come before those that continue it.
    """
    starts = np.cumsum(lengths) - lengths
    own = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(own)) - starts[own]
    before = np.maximum(own - 1, 0)
    comparable = (own > 0) & (at < lengths[before])
    differs = ~comparable | (items[np.where(comparable, starts[before] + at, 0)] != items).any(axis=1)
    shared = lengths.copy()
    np.minimum.at(shared, own[differs], at[differs])
    new = at >= shared[own]
    depth = np.concatenate([[0], at[new] + 1])

    runs = np.ones(2 * len(lengths) + 2, np.int64)
    runs[1] = 0
    runs[2::2] = lengths - shared
    runs[3:-1:2] = lengths[:-1] - shared[1:]
    runs[-1] = lengths[-1] + 1
    signs = np.repeat(np.resize([1, -1], len(runs)), runs)
    opening = np.flatnonzero(signs > 0)
    closing = find_close(np.cumsum(signs), opening)

    size = len(depth)
    number = np.arange(size)
    by_depth = np.sort(depth * size + number)
    above = (depth - 1) * size
    parent = by_depth[np.searchsorted(by_depth, above + number) - 1] - above
    parent[0] = -1
    return Trie(
        depth=depth,
        parent=parent,
        stop=number + (closing - opening + 1) // 2,
        leaf=closing == opening + 1,
        end=np.cumsum(lengths - shared),
        opened_by=np.concatenate([[0], own[new]]),
    )


def find_close(excess: np.ndarray, opening: np.ndarray) -> np.ndarray:
    """For each opening parenthesis the place of the one that closes it."""
    levels = [excess]
    while len(levels[-1]) > BLOCK:
        level = levels[-1]
        padded = np.concatenate([level, np.full(-len(level) % BLOCK, level[-1])])
        levels.append(padded.reshape(-1, BLOCK).min(axis=1))
    below = excess[opening]
    place = opening + 1
    found_at = np.full(len(opening), -1)
    searching = np.arange(len(opening))
    for height, level in enumerate(levels):  # up, until a block holds the place
        for _ in range(BLOCK):
            hit = level[place[searching]] < below[searching]
            found_at[searching[hit]] = height
            searching = searching[~hit]
            place[searching] += 1
            leaves_block = (place[searching] % BLOCK == 0) & (height + 1 < len(levels))
            if leaves_block.any():
                place[searching[leaves_block]] //= BLOCK
                found_at[searching[leaves_block]] = -2 - height
                searching = searching[~leaves_block]
            if not len(searching):
                break
        searching = np.flatnonzero(found_at == -2 - height)
    for height in range(len(levels) - 1, 0, -1):  # down to the place itself
        inside = np.flatnonzero(found_at == height)
        place[inside] *= BLOCK
        found_at[inside] = height - 1
        while len(inside):
            inside = inside[levels[height - 1][place[inside]] >= below[inside]]
            place[inside] += 1
    return place


def range_minimum(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The least value of each range that isn't empty, from minima over lengths that are powers of two."""
    found = np.empty(len(start), values.dtype)
    power = np.frexp(stop - start)[1] - 1
    least = values
    for p in range(int(power.max(initial=0)) + 1):
        chosen = np.flatnonzero(power == p)
        found[chosen] = np.minimum(least[start[chosen]], least[stop[chosen] - (1 << p)])
        least = np.minimum(least[: -(1 << p)], least[1 << p :])
    return found
