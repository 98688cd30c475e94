"""Array and map column helpers built from higher-order built-ins (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def adjacent_pairs(arr: Column) -> Column:
    """[(a0, a1), (a1, a2), ...] of an array; empty for fewer than two elements."""
    n = F.size(arr)
    return F.when(n < 2, F.array().cast("array<struct<left:bigint,right:bigint>>")).otherwise(
        F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.struct(F.element_at(arr, i).alias("left"), F.element_at(arr, i + 1).alias("right")))
    )


def zip_shortest(a: Column, b: Column) -> Column:
    """Pairs of elements at the same place, cut to the shorter array (``arrays_zip`` pads with NULL)."""
    n = F.least(F.size(a), F.size(b))
    return F.arrays_zip(F.slice(a, 1, n), F.slice(b, 1, n))


def running_fold(arr: Column, zero: Column, step) -> Column:
    """Every intermediate result of a left fold (a scan): [zero, step(zero, a0), ...]."""
    return F.aggregate(
        arr,
        F.array(zero),
        lambda acc, x: F.concat(acc, F.array(step(F.element_at(acc, -1), x))),
    )


def get_or_default(m: Column, key, default) -> Column:
    """Map value at ``key``, or ``default`` when the key is absent."""
    return F.coalesce(F.try_element_at(m, F.lit(key)), F.lit(default))


def put(m: Column, key, value) -> Column:
    """Map with ``key`` set to ``value`` (replacing an existing entry)."""
    return F.map_concat(F.map_filter(m, lambda k, v: k != F.lit(key)), F.create_map(F.lit(key), F.lit(value)))


def remove(m: Column, key) -> Column:
    """Map without ``key``."""
    return F.map_filter(m, lambda k, v: k != F.lit(key))


def merge_adding(a: Column, b: Column) -> Column:
    """Union of two numeric maps, adding the values of keys present in both."""
    return F.map_zip_with(a, b, lambda k, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))
