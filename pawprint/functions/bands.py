"""Banding of a continuous measure into ordered classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col

# Weight classes by the midpoint of the metric weight range, in kilograms:
# Toy below 5, Small [5, 10), Medium [10, 25), Large [25, 45), Giant from 45.
WEIGHT_CLASSES = ("Toy", "Small", "Medium", "Large", "Giant")
WEIGHT_CUTS_KG = (5.0, 10.0, 25.0, 45.0)


def band_classify(
    value: Column | str,
    cuts: Sequence[float] = WEIGHT_CUTS_KG,
    labels: Sequence[str] = WEIGHT_CLASSES,
    guard: Column | str | None = None,
) -> Column:
    """Label ``value`` by half-open bands ``[cut_i, cut_i+1)``; NULL stays NULL.

    ``guard`` is an extra column whose NULL also gives NULL, checked first.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("band_classify needs one more label than cut points")
    v = _col(value)
    missing = v.isNull() if guard is None else (_col(guard).isNull() | v.isNull())
    expr = F.when(missing, F.lit(None).cast("string"))
    for cut, label in zip(cuts, labels):
        expr = expr.when(v < F.lit(float(cut)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_ordinal(label: Column | str, labels: Sequence[str] = WEIGHT_CLASSES) -> Column:
    """Map ``labels[i]`` to ``i + 1`` as an int; any other value gives NULL."""
    c = _col(label)
    expr = None
    for i, name in enumerate(labels, start=1):
        expr = (F.when if expr is None else expr.when)(c == F.lit(name), F.lit(i))
    return expr.cast("int")
