"""Array-of-double vector expressions built from Spark's higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0),
                       lambda acc, x: acc + x)


def scale(v: Column, factor: Column) -> Column:
    """Each element times ``factor``."""
    return F.transform(v, lambda x: x * factor)


def norm(v: Column) -> Column:
    """Euclidean norm."""
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def unit_or_null(v: Column, v_norm: Column, limit) -> Column:
    """``v`` divided by its norm, or null when the norm is not above ``limit``."""
    lim = limit if isinstance(limit, Column) else F.lit(float(limit))
    return F.when((v_norm > lim) & (v_norm > 0), F.transform(v, lambda x: x / v_norm))
