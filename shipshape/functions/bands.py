"""Labelling numbers with right-closed intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band edges in years and their labels: (0, 12], (12, 18], (18, 35], (35, 60].
AGE_BAND_EDGES = [0, 12, 18, 35, 60]
AGE_BAND_LABELS = ["Niño (0-12)", "Adolescente (13-18)", "Joven (19-35)", "Adulto (36-60)"]


def bin_column(c: Column, edges=AGE_BAND_EDGES, labels=AGE_BAND_LABELS) -> Column:
    """Label of the right-closed interval (edges[i], edges[i+1]] holding the value.

    Values on or below the first edge, above the last, or NULL get NULL. Unlike
    ``Bucketizer`` (left-closed), a value equal to an inner edge falls in the lower band.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need exactly one label per interval")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_ordinal(label: Column, labels=AGE_BAND_LABELS) -> Column:
    """0-based position of a band label, so that bands sort in interval order."""
    expr = None
    for i, name in enumerate(labels):
        cond = label == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
