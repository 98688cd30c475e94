"""Text splitting and string expressions.

Line-oriented inputs are split the way classic Java line parsers split them:
every separator match cuts, leading and inner empty fields are kept, trailing
empty fields are dropped, an empty string gives one empty field and a string of
separators only gives no field. Spark's ``split`` keeps trailing empty fields,
so ``split_fields`` trims them afterwards, entirely with built-in expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_pattern(sep: str) -> str:
    """A regular expression matching ``sep`` literally."""
    return re.escape(sep) if sep not in ("\t", " ") else sep


def split_fields(col: Column | str, pattern: str) -> Column:
    """Split on every match of ``pattern``, dropping trailing empty fields."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, pattern, -1)
    # 1-based place, counted from the end, of the last non-empty field (0: none).
    last_filled = F.array_position(F.transform(F.reverse(parts), lambda x: x != F.lit("")), True)
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == F.lit(""), F.array(F.lit("")))
        .when(last_filled == 0, F.array().cast("array<string>"))
        .otherwise(F.slice(parts, 1, F.size(parts) - last_filled + 1))
    )


def field(fields: Column, index: int) -> Column:
    """0-based field access that yields NULL past the end."""
    return F.get(fields, index)


def from_end(fields: Column, n: int) -> Column:
    """The n-th field counted from the end (1 is the last); NULL when too short."""
    return F.try_element_at(fields, F.lit(-n))
