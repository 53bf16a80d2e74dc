"""Lookup of numbers in intervals that may overlap."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (inclusive lower bound or None, exclusive upper bound or None, priority, label)
Interval = tuple[float | None, float | None, int, str | None]


def disjoint_segments(intervals: Sequence[Interval]) -> tuple[list[float], list[Interval | None]]:
    """Cut points, and for the stretch before, between and after them the interval that holds there.

    One sweep over the bounds keeps the intervals that are open at each point
    in a heap, so the one with the smallest priority is always on top.
    """
    low, high = float("-inf"), float("inf")
    spans = [(low if i[0] is None else i[0], high if i[1] is None else i[1], i) for i in intervals]
    spans = sorted((s for s in spans if s[0] < s[1]), key=lambda s: s[0])
    points = sorted({x for lo, hi, _ in spans for x in (lo, hi)} | {low})
    heap, at, holders = [], 0, []
    for point in points:
        while at < len(spans) and spans[at][0] <= point:
            lo, hi, interval = spans[at]
            heapq.heappush(heap, (interval[2], at, hi, interval))
            at += 1
        while heap and heap[0][2] <= point:
            heapq.heappop(heap)
        holders.append(heap[0][3] if heap else None)
    cuts, kept = [], [holders[0]]
    for point, holder in zip(points[1:], holders[1:]):
        if holder is not kept[-1] and point < high:
            cuts.append(point)
            kept.append(holder)
    return cuts, kept


def segment_number(value: Column, cuts: Sequence[float]) -> Column:
    """How many of the sorted ``cuts`` are at most ``value``, by binary search inside one expression."""

    def between(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first)
        middle = (first + last) // 2
        return F.when(value < F.lit(cuts[middle]), between(first, middle)).otherwise(between(middle + 1, last))

    return F.when(value.isNotNull(), between(0, len(cuts)))
