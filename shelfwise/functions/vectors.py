"""Vector helpers for exact and approximate nearest-neighbour search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(vec: Column) -> Column:
    """Euclidean norm of an ``array<float>`` in double precision."""
    return F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, x: acc + x)


def usable(vec: Column) -> Column:
    """True for a non-null vector that is not all zeros."""
    return vec.isNotNull() & F.exists(vec, lambda x: x != 0)


def vscore(a: Column, b: Column, norm_a: Column | None = None, norm_b: Column | None = None) -> Column:
    """Vector relevance ``(1 + cosine) / 2`` in double."""
    na = norm(a) if norm_a is None else norm_a
    nb = norm(b) if norm_b is None else norm_b
    return (F.lit(1.0) + dot(a, b) / (na * nb)) / 2.0
