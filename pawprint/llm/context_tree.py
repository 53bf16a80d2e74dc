"""Context-tree weighting over bytes: the probability of a text under a corpus.

A text is the sequence of its lower-cased words, one space between them and
an end symbol after the last. Every byte is coded as eight binary decisions.
For each decision, every suffix of the preceding ``depth`` bytes is a node of
a context tree holding a Krichevsky-Trofimov estimate; the tree's weights mix
the estimates of all depths, by how well each explains the counted corpus.

Every context that occurs ``LEAST_COUNT`` times is a node, however large the
corpus is. Those seen once share one more node below their parent, which
estimates what follows contexts never seen. Contexts are numbered with the
nearest byte first, so a sorted range of them is a set of whole subtrees and
can be weighed apart from all others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pawprint.llm.text_arrays import END, TextBlock

DEPTH = 5
LEAST_COUNT = 2
SPACE = 0x20


def symbols(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The coded bytes of a block's texts, where each text's bytes begin, and word counts."""
    starts, ends, words = block.words()
    data = block.data.copy()
    data[ends] = SPACE
    filled = words > 0
    last = np.cumsum(words)[filled] - 1
    data[ends[last][block.closes[filled]]] = END
    kept = np.zeros(len(data), dtype=bool)
    kept[ends] = True
    kept |= ~block.white
    kept[block.bounds[1:][~filled & block.closes] - 1] = True
    before = np.concatenate([[0], np.cumsum(kept)])
    return data[kept], before[block.bounds], words


def preceding(coded: np.ndarray, bounds: np.ndarray, distance: int) -> np.ndarray:
    """The byte ``distance`` places before each byte of the same text, or zero."""
    out = np.zeros_like(coded)
    out[distance:] = coded[:-distance]
    for k in range(distance):
        at = bounds[:-1] + k
        out[at[at < bounds[1:]]] = 0
    return out


def context_keys(block: TextBlock, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each coded byte in the lowest eight bits, the bytes before it above, nearest
    highest; and where each text's bytes begin."""
    coded, bounds, _ = symbols(block)
    keys = coded.astype(np.uint64)
    for k in range(1, depth + 1):
        keys |= preceding(coded, bounds, k).astype(np.uint64) << np.uint64(8 * (depth - k + 1))
    return keys, bounds


def _log_kt(n: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of sequences with ``n[..., bit]`` zeros and ones."""
    out, some = np.zeros(n.shape[:-1]), n.any(axis=-1)
    zeros, ones = n[some].T
    out[some] = _log_gamma(ones + 0.5) + _log_gamma(zeros + 0.5) - _log_gamma(ones + zeros + 1.0) - np.log(np.pi)
    return out


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after lifting small arguments above eight."""
    lift = np.zeros_like(x)
    small = x < 8
    low = x[small]
    add = np.zeros_like(low)
    for k in range(8):
        add += np.log(low + k)
    lift[small] = add
    y = np.where(small, x + 8, x)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - lift


def _ones(n: np.ndarray) -> np.ndarray:
    """Estimated probability of a one."""
    return (n[..., 1] + 0.5) / (n.sum(axis=-1) + 1)


def _sum_by(parents: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of each parent; ``parents`` is sorted."""
    out = np.zeros((size, *values.shape[1:]))
    first = np.flatnonzero(np.diff(parents, prepend=-1))
    if len(first):
        out[parents[first]] = np.add.reduceat(values, first, axis=0)
    return out


@dataclass(frozen=True)
class Subtrees:
    """The nodes of depths ``top`` to ``depth`` over sorted, distinct ``keys`` with counts ``n``.

    All keys of a context of depth ``top`` must be there. Keys counted zero
    times get a probability and change nothing.
    """

    keys: np.ndarray
    n: np.ndarray
    top: int
    depth: int

    @cached_property
    def nodes(self) -> list[np.ndarray]:
        """Per depth, the node that each key belongs to, or -1."""
        out = []
        for d in range(self.top, self.depth + 1):
            context = self.keys >> np.uint64(8 * (self.depth - d + 1))
            run = np.cumsum(np.concatenate([[False], context[1:] != context[:-1]]))
            kept = np.bincount(run, self.n) >= (LEAST_COUNT if d else 0)
            out.append(np.where(kept, np.cumsum(kept) - 1, -1)[run])
        return out

    @cached_property
    def counts(self) -> list[np.ndarray]:
        """Per depth, zeros and ones of each node's 255 binary decisions."""
        out, byte = [], (self.keys & np.uint64(255)).astype(np.int64)
        for node in self.nodes:
            size, has = int(node.max()) + 1, node >= 0
            # Without any node at this depth the count would be of integers.
            table = np.bincount(node[has] * 256 + byte[has], self.n[has], minlength=256 * size).astype(np.float64)
            halves = [table.reshape(size, 1 << bit, 2, 128 >> bit).sum(axis=3) for bit in range(8)]
            out.append(np.concatenate(halves, axis=1))
        return out

    @cached_property
    def parents(self) -> list[np.ndarray]:
        """Per depth below the first, the parent of each node."""
        out = [np.empty(0, np.int64)]
        for above, node in zip(self.nodes, self.nodes[1:]):
            first = np.flatnonzero((node >= 0) & np.diff(node, prepend=-1).astype(bool))
            out.append(above[first])
        return out

    def weigh(self, below: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, list]:
        """Weighted log probability of each first node, and every node's part in the mix.

        From the leaves up, a node's weighted probability is the even mix of
        its own estimate and the product of its children's. ``below`` has the
        sums over the children of the last depth, if it has any: their
        weighted log probabilities and their counts.
        """
        mixes = []
        for d in range(len(self.counts) - 1, -1, -1):
            n = self.counts[d]
            weighted, share, other = _log_kt(n), np.ones(n.shape[:2]), np.zeros(n.shape[:2])
            if below:
                rest = n - below[1]
                own, split = weighted, below[0] + _log_kt(rest)
                weighted = np.logaddexp(own, split) - np.log(2)
                share, other = np.exp(own - np.log(2) - weighted), _ones(rest)
            mixes.append((share, other))
            if d:
                size = len(self.counts[d - 1])
                below = _sum_by(self.parents[d], weighted, size), _sum_by(self.parents[d], n, size)
        return weighted, mixes[::-1]

    def predict(self, mixes: list, so_far: np.ndarray, reach: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
        """Probability of a one at each node's decisions, for contexts that have no node below it.

        From the root down, each node's part of the mix weighs its estimate.
        ``so_far`` is the sum of the estimates above and ``reach`` the weight
        left for those below; both are returned for the last depth.
        """
        out = []
        for d, (share, other) in enumerate(mixes):
            if d:
                so_far, reach = so_far[self.parents[d]], reach[self.parents[d]]
            so_far = so_far + reach * share * _ones(self.counts[d])
            reach = reach * (1 - share)
            out.append(so_far + reach * other)
        return out, so_far, reach


def log10_of_bytes(ones: np.ndarray, row: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Log10 probability of each byte, the product of its eight decisions in its row of ``ones``."""
    out = np.zeros(len(byte))
    for bit in range(8):
        one = np.clip(ones[row, (1 << bit) - 1 + (byte >> (8 - bit))], 1e-12, 1 - 1e-12, dtype=np.float64)
        out += np.log10(np.where(byte >> (7 - bit) & 1, one, 1 - one))
    return out
