"""Writing tables in several formats and save modes, and reading them back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODE_OUTCOME = {"overwrite": "written", "append": "appended", "ignore": "skipped", "errorifexists": "error"}

# Delimited text settings that keep every value: quotes around all fields,
# quotes doubled inside them, multi-line records, NULL as \N, timestamps to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def write_modes(spark: SparkSession, df: DataFrame, folder: str, modes=("overwrite", "append", "ignore", "errorifexists")) -> DataFrame:
    """Write ``df`` as JSON lines to ``folder`` once per save mode; report each outcome and the row count after.

    ``folder`` must not exist yet: the overwrite step then only ever replaces
    what this function itself wrote.
    """
    if _exists(spark, folder):
        raise ValueError(f"{folder} already exists; give a new folder")
    report = []
    for mode in modes:
        existed = _exists(spark, folder)
        try:
            df.write.mode(mode).json(folder)
            outcome = "skipped" if (mode == "ignore" and existed) else MODE_OUTCOME[mode] if mode != "errorifexists" else "written"
            if mode == "ignore" and not existed:
                outcome = "written"
        except AnalysisException:
            outcome = "error"
        rows_after = spark.read.text(folder).count() if _exists(spark, folder) else 0
        report.append((mode, outcome, rows_after))
    return spark.createDataFrame(report, "mode string, outcome string, rows_after bigint")


def _exists(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.format("text").load(folder).limit(0).collect()
        return True
    except AnalysisException:
        return False


def _change_texts(df: DataFrame, pattern: str, change) -> DataFrame:
    texts = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(f"`{c}`").rlike(pattern), change(F.col(f"`{c}`"))).otherwise(F.col(f"`{c}`")) for c in texts})


def write_format(df: DataFrame, fmt: str, path: str) -> None:
    """Store ``df`` as 'text' (delimited, with a header), 'orc' or 'parquet'."""
    if fmt == "text":
        # A text that reads like the mark for NULL gets one more backslash, and loses it when read.
        df = _change_texts(df, r"^\\+N\z", lambda c: F.concat(F.lit("\\"), c))
        df.write.options(**CSV_OPTIONS).csv(path)
    else:
        df.write.format(fmt).save(path)


def read_format(spark: SparkSession, fmt: str, path: str, schema) -> DataFrame:
    """Read back what ``write_format`` stored, with the source schema."""
    if fmt == "text":
        return _change_texts(spark.read.schema(schema).options(**CSV_OPTIONS).csv(path), r"^\\\\+N\z", lambda c: F.substring(c, 2, 1 << 30))
    return spark.read.schema(schema).format(fmt).load(path)


def multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames hold the same rows with the same multiplicities."""
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def format_roundtrip(spark: SparkSession, df: DataFrame, root: str, formats=("text", "orc", "parquet")) -> DataFrame:
    """Store ``df`` in each format under ``root/<format>``, read it back and compare."""
    report = []
    for fmt in formats:
        path = f"{root}/{fmt}"
        write_format(df, fmt, path)
        back = read_format(spark, fmt, path, df.schema)
        report.append((fmt, back.count(), multiset_equal(df, back)))
    return spark.createDataFrame(report, "format string, row_count bigint, equal boolean")


def delimited_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One text line per row: fields as text joined by ``sep``, NULL as empty so fields never shift."""
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias("line"))


def export_delimited(df: DataFrame, folder: str, sep: str = "\t") -> None:
    delimited_lines(df, sep).write.mode("errorifexists").option("lineSep", "\n").text(folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


def jdbc_copy(
    spark: SparkSession, df: DataFrame, url: str, table: str, key: str, properties: dict | None = None, partitions: int = 4
) -> DataFrame:
    """Write ``df`` to a new database table (failing if it exists) and read it all back.

    The read is split into ``partitions`` parallel range reads on ``key``,
    whose bounds come from one MIN/MAX query against the database.
    """
    props = dict(properties or {})
    df.write.mode("errorifexists").jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props).first()
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions, properties=props,
    )
