"""Catalog, formats, file trees, structured text and SQL functions, on data the tests build."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from kestrel.functions.sql_functions import register_add_n, register_name_prefix
from kestrel.sources import catalog, formats
from oracle import rows_of


def test_lifecycle_refusals(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", "North")], "city_id bigint, city_name string, area string")
    report = rows_of(catalog.table_lifecycle(spark, rows, "lifecycle_ns", str(tmp_path / "ns.db")))
    assert [r[2] for r in report] == ["created", "already_exists", "rejected", "exists", "rejected", "dropped", "dropped"]
    assert not spark.catalog.databaseExists("lifecycle_ns")


def test_write_modes(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    got = rows_of(formats.write_modes(spark, df, str(tmp_path / "json")))
    assert got == [("overwrite", "written", 2), ("append", "appended", 4), ("ignore", "skipped", 4), ("errorifexists", "error", 4)]


def test_format_round_trip_keeps_awkward_text(spark, tmp_path):
    t = datetime.datetime(2024, 3, 1, 1, 2, 3, 456789)
    rows = [(1, 1, t, 'a,"b"\nc\t中\U0001F600'), (1, 1, t, 'a,"b"\nc\t中\U0001F600'), (2, 2, t, None), (3, 3, t, ""), (4, 4, t, "\\N?"), (5, 5, t, "\\N"), (6, 6, t, "\\\\N")]
    df = spark.createDataFrame(rows, "post_id bigint, author bigint, ts timestamp, content string")
    got = rows_of(formats.format_roundtrip(spark, df, str(tmp_path / "fmt")))
    assert got == [("text", 7, True), ("orc", 7, True), ("parquet", 7, True)]


def test_delimited_export_keeps_fields_in_place(spark, tmp_path):
    df = spark.createDataFrame([(1, None, "x"), (2, "n", None)], "id bigint, name string, info string")
    out = str(tmp_path / "tsv")
    formats.export_delimited(df, out)
    assert sorted(r.line for r in formats.read_lines(spark, out).collect()) == ["1\t\tx", "2\tn\t"]


def test_external_table_drop_keeps_files(spark, tmp_path):
    loc = str(tmp_path / "ext")
    spark.range(5).write.parquet(loc)
    assert rows_of(catalog.external_table_roundtrip(spark, "ext_t", loc)) == [("table", 5), ("files_after_drop", 5)]


def test_sql_functions(spark):
    register_add_n(spark, 5, "add_n_test")
    register_name_prefix(spark, "Name:", "prefix_test")
    got = spark.sql("SELECT add_n_test(1) a, add_n_test(NULL) b, prefix_test('x') c, prefix_test(NULL) d").first()
    assert tuple(got) == (6, None, "Name:x", None)


def test_warehouse_load_appends(spark, tmp_path):
    src = tmp_path / "t"
    src.mkdir()
    (src / "part.txt").write_text("1\ta b\t\\N\n2\t\t\n", encoding="utf-8")
    schema = "id bigint, name string, info string"
    sources = {"things": (str(src), _parse_datatype_string(schema))}
    first = rows_of(catalog.warehouse_load(spark, "wh_test", sources, str(tmp_path / "wh.db")))
    second = rows_of(catalog.warehouse_load(spark, "wh_test", sources, str(tmp_path / "wh.db")))
    assert first == [("things", 2)] and second == [("things", 4)]
    rows = rows_of(spark.table("wh_test.things").where(F.col("id") == 2))
    assert rows == [(2, "", ""), (2, "", "")]
    spark.sql("DROP DATABASE wh_test CASCADE")


def test_delimited_lines_keep_text_exact(spark):
    # Made-up texts with the characters that the format itself uses.
    texts = ["a\tb", "a\nb", "\\N", "\\", "\\t", "\\\t\\", "", " a ", None]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "id bigint, name string, n int")
    back = catalog.parse_delimited(catalog.delimited_lines(rows), rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_delimited_lines_refuse_a_bad_number(spark):
    with pytest.raises(Exception, match="id is no bigint: x"):
        catalog.parse_delimited(spark.createDataFrame([("x\ta",)], "value string"), _parse_datatype_string("id bigint, name string")).collect()
