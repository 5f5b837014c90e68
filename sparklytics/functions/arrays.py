"""Array-of-double helpers: dot products, norms and squared distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: Column | str, b: Column | str) -> Column:
    """Sum of element products; null when the lengths differ or either is null."""
    a, b = _col(a), _col(b)
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(a) == F.size(b), total)


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance of two equally long arrays."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def l2_norm(a: Column | str) -> Column:
    a = _col(a)
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def unit_scale(a: Column | str) -> Column:
    """The array divided by its Euclidean norm; an all-zero array stays zero."""
    a = _col(a)
    norm = l2_norm(a)
    return F.when(norm == 0, a).otherwise(F.transform(a, lambda x: x / norm))


def dense_from_sparse(size: Column | int, indices: Column | str,
                      values: Column | str) -> Column:
    """Dense array of ``size`` from 0-based ``indices`` and their ``values`` (absent = 0)."""
    size = F.lit(size) if isinstance(size, int) else size
    indices, values = _col(indices), _col(values)

    def at(i: Column) -> Column:
        pos = F.array_position(indices, i)
        return F.when(pos > 0, F.element_at(values, pos.cast("int"))).otherwise(F.lit(0.0))

    return F.transform(F.sequence(F.lit(0), size - 1), at)
