"""Strict parsing of numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal integer text: an optional minus sign and digits, nothing else, no final line break either.
SIGNED_DIGITS = r"^-?[0-9]+\z"
# Decimal integer text as Java's Long.parseLong reads it: optional sign and digits.
JAVA_LONG_TEXT = r"^[+-]?[0-9]+\z"


def strict_bigint(col: Column | str, pattern: str = SIGNED_DIGITS) -> Column:
    """The text as bigint when it matches ``pattern`` and fits; otherwise NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


def parse_id_list(col: Column | str) -> Column:
    """Comma-separated integers to ``array<bigint>``; a bad token becomes a NULL element.

    NULL and the text ``null`` give NULL. Pair with ``checked_id_list`` to fail on bad tokens.
    """
    c = F.col(col) if isinstance(col, str) else col
    ids = F.transform(F.split(c, ",", -1), lambda t: strict_bigint(t, JAVA_LONG_TEXT))
    return F.when(c.isNotNull() & (c != F.lit("null")), ids)


def checked_id_list(parsed: Column, raw: Column, what: str) -> Column:
    """``parsed`` unchanged, or a job failure naming ``raw`` when any element did not parse."""
    bad = F.exists(parsed, lambda x: x.isNull())
    return F.when(F.coalesce(bad, F.lit(False)), F.raise_error(F.concat(F.lit(f"invalid {what}: "), raw))).otherwise(parsed)


def id_list(col: Column | str, what: str = "id list") -> Column:
    """Comma-separated integer list to ``array<bigint>``.

    NULL and the text ``null`` give NULL. Any token that is not an integer fails
    the job with an error naming the list, as a loader of typed data must.
    """
    c = F.col(col) if isinstance(col, str) else col
    ids = F.transform(F.split(c, ",", -1), lambda t: strict_bigint(t, JAVA_LONG_TEXT))
    bad = F.exists(ids, lambda x: x.isNull())
    present = c.isNotNull() & (c != F.lit("null"))
    return F.when(
        present,
        F.when(bad, F.raise_error(F.concat(F.lit(f"invalid {what}: "), c))).otherwise(ids),
    )
