"""Array and map column operations that need more than one Spark call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def split_parity(col: str | Column) -> Column:
    """struct(even, odd): the even and the odd numbers of an integer array, order kept."""
    a = _c(col)
    return F.struct(F.filter(a, lambda x: x % 2 == 0).alias("even"),
                    F.filter(a, lambda x: x % 2 != 0).alias("odd"))


def remove_at(col: str | Column, index: int) -> Column:
    """The array without its element at zero-based ``index``."""
    return F.filter(_c(col), lambda x, i: i != F.lit(index))


def zip_to_shortest(cols: Sequence[str]) -> Column:
    """Zip arrays position by position, stopping at the shortest (Spark pads with nulls otherwise)."""
    shortest = F.least(*[F.size(F.col(c)) for c in cols])
    return F.arrays_zip(*[F.slice(F.col(c), 1, shortest).alias(c) for c in cols])


def map_put(col: str | Column, key, value) -> Column:
    """The map with ``key`` set to ``value`` (replacing any old value)."""
    m = _c(col)
    rest = F.map_filter(m, lambda k, v: k != F.lit(key))
    return F.map_concat(rest, F.create_map(F.lit(key), F.lit(value)))


def map_remove(col: str | Column, key) -> Column:
    return F.map_filter(_c(col), lambda k, v: k != F.lit(key))


def common_or_missing(a: str | Column, b: str | Column) -> Column:
    """The shared elements when ``a`` contains all of ``b``, otherwise the elements of ``b`` missing from ``a``."""
    x, y = _c(a), _c(b)
    contains = F.size(F.array_except(y, x)) == 0
    return F.when(contains, F.array_intersect(x, y)).otherwise(F.array_except(y, x))
