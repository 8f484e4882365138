"""Vector expressions: packed item vectors, sparse profiles, factor dot products.

Item vectors are packed as short ``ARRAY<STRUCT<tag STRING, weight DOUBLE>>``
sorted by tag, and profiles as maps from a user's own tags to their weights, so
neither grows with the vocabulary.  Sorting the packed arrays makes every
floating-point sum run in the same order, so scores do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes below this are treated as exactly zero (weights, dots, cosines, norms).
ZERO_TOLERANCE = 1e-9


def snap_zero(value: Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """``value`` with magnitudes below ``tolerance`` replaced by 0.0."""
    return F.when(F.abs(value) < F.lit(tolerance), F.lit(0.0)).otherwise(value)


def pack_entries(key: str, weight: str, name: str = "tag") -> Column:
    """Aggregate expression: the group's (key, weight) pairs as an array sorted by key."""
    return F.array_sort(
        F.collect_list(F.struct(F.col(key).alias(name), F.col(weight).cast("double").alias("weight")))
    )


def entries_norm(entries: Column) -> Column:
    """Euclidean norm of a packed entry array."""
    return F.sqrt(
        F.aggregate(entries, F.lit(0.0), lambda acc, e: acc + e["weight"] * e["weight"])
    )


def sparse_dot(entries: Column, profile: Column) -> Column:
    """Dot product of a packed entry array with a map of weights; absent tags weigh 0."""
    return F.aggregate(
        entries,
        F.lit(0.0),
        lambda acc, e: acc + e["weight"] * F.coalesce(F.element_at(profile, e["tag"]), F.lit(0.0)),
    )


def float_dot(left: Column, right: Column) -> Column:
    """Dot product of two ``ARRAY<FLOAT>`` factor vectors, accumulated in FLOAT."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b),
        F.lit(0.0).cast("float"),
        lambda acc, v: acc + v,
    )
