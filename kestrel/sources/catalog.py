"""Catalog work: warehouse loads, namespaced tables, external tables, SQL on files.

Tables are plain data-source (Parquet) tables in the session catalog; a
namespace can be given its own location so that tables land on shared
storage. Refusals follow the rules of a versioned store's admin API: a
table that exists is not created again, a kept-versions setting must be
positive, and a non-empty namespace is dropped only when asked to cascade.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


NULL_TEXT = "\\N"


def _q(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> bool:
    """Create ``namespace`` if absent; True when it was created."""
    if spark.catalog.databaseExists(namespace):
        return False
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(namespace)}{loc}")
    return True


def delimited_lines(rows: DataFrame) -> DataFrame:
    """One tab-delimited line per row, as ``parse_delimited`` reads it.

    NULL is ``\\N``; a backslash, tab or line break inside a text is written as
    ``\\\\``, ``\\t`` or ``\\n``.
    """
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        for plain, escaped in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n")):
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return F.coalesce(text, F.lit(NULL_TEXT))

    return rows.select(F.concat_ws("\t", *map(field, rows.columns)).alias("value"))


def parse_delimited(lines: DataFrame, schema: StructType) -> DataFrame:
    """Typed rows from tab-delimited lines with the escapes of ``delimited_lines``.

    Fields are split on every tab, trailing empty fields included, so an empty
    last column stays an empty string. A value that is not of its column's type
    fails the job.
    """
    fields = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(fields, i)
        raw = F.when(raw != F.lit(NULL_TEXT), raw)
        if f.dataType.simpleString() == "string":
            # Between doubled backslashes, a single one always starts an escape.
            plain = F.transform(
                F.split(raw, r"\\\\", -1),
                lambda part: F.replace(F.replace(part, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")),
            )
            value = F.array_join(plain, "\\")
        else:
            typed = raw.try_cast(f.dataType)
            bad = F.concat(F.lit(f"{f.name} is no {f.dataType.simpleString()}: "), raw)
            value = F.when(raw.isNotNull() & typed.isNull(), F.raise_error(bad)).otherwise(typed)
        cols.append(value.alias(f.name))
    return lines.select(*cols)


def warehouse_load(
    spark: SparkSession, database: str, sources: dict[str, tuple[str, StructType]], location: str | None = None
) -> DataFrame:
    """Create ``database`` if absent, create each table, append its tab-delimited files.

    ``sources`` maps table name to (folder of text files, schema). Loading
    twice appends twice. The databases are listed after the load, and the
    result holds each table's row count read back from the catalog.
    """
    create_namespace(spark, database, location)
    counts = None
    for table, (path, schema) in sources.items():
        name = f"{database}.{table}"
        if not spark.catalog.tableExists(name):
            spark.createDataFrame([], schema).write.format("parquet").saveAsTable(_q(name))
        rows = parse_delimited(spark.read.option("lineSep", "\n").text(path), schema)
        rows.write.insertInto(_q(name))
        n = spark.table(_q(name)).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "row_count")
        counts = n if counts is None else counts.unionByName(n)
    spark.catalog.listDatabases()
    return counts


def create_versioned_table(spark: SparkSession, name: str, rows: DataFrame, max_versions: int, location: str | None = None) -> str:
    """Create table ``name`` (namespace created if missing) with a ``max_versions`` property.

    Returns 'created', 'already_exists' or 'rejected' (versions must be positive).
    """
    if max_versions <= 0:
        return "rejected"
    namespace = name.split(".")[0]
    create_namespace(spark, namespace, location)
    if spark.catalog.tableExists(name):
        return "already_exists"
    rows.writeTo(_q(name)).using("parquet").tableProperty("max_versions", str(int(max_versions))).create()
    return "created"


def table_exists(spark: SparkSession, name: str) -> str:
    return "exists" if spark.catalog.tableExists(name) else "absent"


def drop_table(spark: SparkSession, name: str) -> str:
    if not spark.catalog.tableExists(name):
        return "absent"
    spark.sql(f"DROP TABLE {_q(name)}")
    return "dropped"


def drop_namespace(spark: SparkSession, namespace: str, cascade: bool = False) -> str:
    """Drop ``namespace``; without ``cascade`` a non-empty one is refused ('rejected')."""
    if not spark.catalog.databaseExists(namespace):
        return "absent"
    try:
        spark.sql(f"DROP DATABASE {_q(namespace)}{' CASCADE' if cascade else ' RESTRICT'}")
    except AnalysisException:
        return "rejected"
    return "dropped"


def table_lifecycle(spark: SparkSession, rows: DataFrame, namespace: str = "ns1", location: str | None = None) -> DataFrame:
    """The seven-step create/check/drop script on ``namespace``; one row per step.

    The script ends by dropping the namespace with everything in it, so it
    only runs on a namespace that does not exist yet: it drops nothing it did
    not create.
    """
    if spark.catalog.databaseExists(namespace):
        raise ValueError(f"namespace {namespace} already exists; the script only drops what it creates")
    t, t2 = f"{namespace}.t", f"{namespace}.t2"
    steps = [
        ("create_table", lambda: create_versioned_table(spark, t, rows, 1, location)),
        ("create_table", lambda: create_versioned_table(spark, t, rows, 1, location)),
        ("create_table", lambda: create_versioned_table(spark, t2, rows, 0, location)),
        ("table_exists", lambda: table_exists(spark, t)),
        ("drop_namespace", lambda: drop_namespace(spark, namespace, cascade=False)),
        ("drop_table", lambda: drop_table(spark, t)),
        ("drop_namespace", lambda: drop_namespace(spark, namespace, cascade=True)),
    ]
    report = [(i, action, run()) for i, (action, run) in enumerate(steps, start=1)]
    return spark.createDataFrame(report, "step int, action string, outcome string")


def external_table_roundtrip(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Declare an external table over existing files, count it, drop it, count the files again."""
    spark.sql(f"CREATE TABLE {_q(name)} USING {fmt} LOCATION '{location}'")
    through_table = spark.table(_q(name)).agg(F.count(F.lit(1)).alias("n")).first()["n"]
    spark.sql(f"DROP TABLE {_q(name)}")
    after_drop = spark.read.format(fmt).load(location).agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return spark.createDataFrame([("table", through_table), ("files_after_drop", after_drop)], "phase string, row_count bigint")


def sql_on_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Cities per area, querying files in place with SQL (no table registered)."""
    return spark.sql(f"SELECT area, count(*) AS n FROM {fmt}.`{path}` GROUP BY area")
