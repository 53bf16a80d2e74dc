"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts arrive as Arrow string columns. They are handled in blocks of a few
megabytes, so memory stays bounded however long a text or a batch is. A word
is a run of bytes other than space and 0x09 to 0x0D; letters A to Z are
lower-cased, all other bytes stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
END = 0x0A

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_SIGN = np.ones(256, dtype=bool)
_SIGN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
# One random 64-bit value per byte value, and an odd base for positions.
_BYTE_VALUE = np.random.Generator(np.random.PCG64(20260215)).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TextBlock:
    """Lower-cased bytes of several texts (or of one part of a long text).

    ``bounds[i]:bounds[i + 1]`` are the bytes of the i-th text, closed by one
    ``END`` byte; ``rows[i]`` is its row. ``closes[i]`` is False when the
    text goes on in the next block.
    """

    data: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    closes: np.ndarray

    @cached_property
    def white(self) -> np.ndarray:
        """Whether each byte is white space."""
        return _WHITE[self.data]

    @cached_property
    def punctuated(self) -> np.ndarray:
        """Whether each byte is white space, punctuation or a sign, not a letter or digit."""
        return _SIGN[self.data]

    def words(self, white: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the number of words of each text.

        ``white`` tells which bytes separate words, white space by default.
        """
        white = self.white if white is None else white
        before = np.empty_like(white)
        before[0] = True
        before[1:] = white[:-1]
        starts = np.flatnonzero(before & ~white)
        ends = np.flatnonzero(white & ~before)
        return starts, ends, np.diff(np.searchsorted(starts, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
        powers, inverses = _powers(1 << (len(self.data) - 1).bit_length())
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * powers[: len(self.data)], out=sums[1:])
        h = (sums[ends] - sums[starts]) * inverses[starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        return h


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def closed_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each closed by ``END``, and their bounds; null is an empty text."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    closed = pc.binary_join_element_wise(texts, pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
    if isinstance(closed, pa.ChunkedArray):
        closed = closed.combine_chunks()
    bounds = np.frombuffer(closed.buffers()[1], dtype=np.int64)[closed.offset : closed.offset + len(closed) + 1]
    data = np.frombuffer(closed.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a column into blocks; a text longer than a block is cut at white space."""
    if not len(column):
        return
    data, bounds = closed_texts(column)
    row, n = 0, len(bounds) - 1
    while row < n:
        if bounds[row + 1] - bounds[row] <= 2 * block_bytes:
            last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1)
            yield TextBlock(
                _LOWER[data[bounds[row] : bounds[last]]],
                bounds[row : last + 1] - bounds[row],
                np.arange(row, last),
                np.ones(last - row, dtype=bool),
            )
            row = last
            continue
        at, stop = int(bounds[row]), int(bounds[row + 1])
        while at < stop:
            to = _white_from(data, min(at + block_bytes, stop - 1), stop) + 1
            part = _LOWER[data[at:to]]
            part[-1] = END
            yield TextBlock(part, np.array([0, to - at]), np.array([row]), np.array([to == stop]))
            at = to
        row += 1


def _white_from(data: np.ndarray, at: int, stop: int) -> int:
    """The first white-space position from ``at`` on; the text's END byte is one."""
    while True:
        found = np.flatnonzero(_WHITE[data[at : min(at + 4096, stop)]])
        if len(found):
            return at + int(found[0])
        at += 4096
