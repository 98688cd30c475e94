"""Functions registered for SQL use.

Scalar functions are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``):
Catalyst inlines them, so they run inside whole-stage code generation like
any built-in. The truncated-mean aggregate lives in
``kestrel.operators.messages.register_int_avg``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_add_n(spark: SparkSession, n: int = 5, name: str = "add_n") -> None:
    """``name(x)`` returns x + n, NULL for NULL."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x BIGINT) RETURNS BIGINT RETURN x + {int(n)}")


def register_name_prefix(spark: SparkSession, prefix: str = "Name:", name: str = "name_prefix") -> None:
    """``name(s)`` returns ``prefix`` followed by s, NULL for NULL."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN concat({_sql_string(prefix)}, s)"
    )


def _fields_sql(text: str, pattern: str) -> str:
    """SQL for splitting ``text`` on every match of ``pattern``, dropping trailing empty fields."""
    parts = f"split({text}, {pattern}, -1)"
    last_filled = f"array_position(transform(reverse({parts}), x -> x <> ''), true)"
    return (
        f"CASE WHEN {text} = '' THEN array('') "
        f"WHEN {last_filled} = 0 THEN CAST(array() AS ARRAY<STRING>) "
        f"ELSE slice({parts}, 1, size({parts}) - {last_filled} + 1) END"
    )


def register_regex_split(spark: SparkSession, name: str = "regex_split") -> None:
    """Table function ``name(line, pattern)``: one row (pos, token) per field of the line.

    Fields are cut at every match of the regular expression, leading and inner
    empty fields are kept, trailing empty ones dropped, and an empty line gives
    one empty field. It is a SQL table function, so Catalyst inlines it into
    the calling query (``FROM t, LATERAL regex_split(t.line, ' ')``).
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING, pattern STRING) "
        f"RETURNS TABLE (pos INT, token STRING) "
        f"RETURN SELECT pos, token FROM (SELECT posexplode({_fields_sql('line', 'pattern')}) AS (pos, token))"
    )


def sql_literal(text: str) -> str:
    """``text`` as a SQL string literal."""
    return _sql_string(text)
