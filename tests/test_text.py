"""Line splitting rules and the text-log jobs."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.functions.text import split_fields
from kestrel.operators import joins as jn
from kestrel.operators import textlogs as tx
from kestrel.plans import text_jobs as jobs
from oracle import assert_matches


def java_split(s: str, sep: str) -> list[str]:
    """Plain-Python model of Java's String.split with a literal separator."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab \t", max_size=8), min_size=1, max_size=12))
def test_split_fields_matches_java_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.f for r in df.select(split_fields("line", " ").alias("f")).collect()]
    assert got == [java_split(x, " ") for x in lines]


def test_split_fields_edge_cases(spark):
    df = spark.createDataFrame([("",), ("   ",), (" a  b  ",), (None,)], "line string")
    got = [r.f for r in df.select(split_fields("line", " ").alias("f")).collect()]
    assert got == [[""], [], ["", "a", "", "b"], None]


CASES = [
    ("word_count", tx.WORD_COUNT_SQL),
    ("access_log_urls", tx.ACCESS_LOG_URLS_SQL),
    ("access_log_daily_url_hits", tx.ACCESS_LOG_DAILY_URL_HITS_SQL),
    ("top_ads_per_province", tx.TOP_ADS_PER_PROVINCE_SQL),
    ("traffic_totals_by_phone", tx.TRAFFIC_TOTALS_BY_PHONE_SQL),
    ("order_product_reduce_join", jn.ORDER_PRODUCT_REDUCE_JOIN_SQL),
    ("order_product_map_join", jn.ORDER_PRODUCT_MAP_JOIN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_matches(getattr(jobs, name)(spark, d), sql, d)


LINES = "path string, line_no bigint, line string"


def test_video_clean_examples(spark):
    rows = [
        ("v", 1, "id\tup\t5\tPeople & Blogs\t10\t20\t1.5\t3\t4"),
        ("v", 2, "id\tup\t5\tMusic\t10\t20\t1.5\t3\t4\tr1\tr2\t\t"),
        ("v", 3, "too\tshort"),
        ("v", 4, "id\tup\tx\tA B\t10\t20\tnan?\t3\t4\t\tr9"),
    ]
    df = spark.createDataFrame(rows, LINES)
    got = {r.line_no: r.line for r in tx.video_records_clean(df).collect()}
    assert got == {
        1: "id\tup\t5\tPeople&Blogs\t10\t20\t1.5\t3\t4",
        2: "id\tup\t5\tMusic\t10\t20\t1.5\t3\t4\tr1&r2",
        4: "id\tup\tx\tAB\t10\t20\tnan?\t3\t4\t&r9",
    }
    table = {r.video_id + str(r.related_ids): r for r in tx.video_table(df).collect()}
    assert len(table) == 3
    bad = [r for r in tx.video_table(df).collect() if r.age is None][0]
    assert bad.rate is None and bad.categories == ["AB"] and bad.related_ids == ["", "r9"]


def test_traffic_counts_from_the_end_and_quarantines(spark):
    rows = [
        ("t", 1, "1\t100\t10.0.0.1\thost\t5\t7\t200"),
        ("t", 2, "2\t100\t10.0.0.1\t3\t4\t200"),
        ("t", 3, "3\t200\t10.0.0.1\tx\ty\t200"),
        ("t", 4, "short"),
    ]
    parsed = tx.traffic_parse(spark.createDataFrame(rows, LINES))
    got = {r.phone: (r.up, r.down, r.total) for r in tx.traffic_totals(parsed).collect()}
    assert got == {"100": (8, 11, 19)}
    assert sorted(r.line_no for r in tx.traffic_quarantine(parsed).collect()) == [3, 4]


def test_regex_split_rows_positions(spark):
    df = spark.createDataFrame([("w", 1, "a,,b,"), ("w", 2, "")], LINES)
    got = [(r.line_no, r.pos, r.token) for r in tx.regex_split_rows(df, ",").orderBy("line_no", "pos").collect()]
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, "")]


def test_routed_lines_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, "has GET"), ("a", 2, "no"), ("a", 3, "")], LINES)
    out = str(tmp_path / "routes")
    tx.write_routed(tx.route_lines(df, "GET"), out)
    got = sorted((r.route, r.line) for r in tx.read_routed(spark, out).collect())
    assert got == [("match", "has GET"), ("other", ""), ("other", "no")]


def test_cogroup_and_secondary_sort(spark):
    orders = spark.createDataFrame([("o", 1, "1\tp1\t5"), ("o", 2, "2\tp1\t3"), ("o", 3, "3\tp9\t1")], LINES)
    products = spark.createDataFrame([("p", 1, "p1\tB"), ("p", 2, "p1\tA"), ("p", 3, "p2\tC")], LINES)
    o, p = jn.order_lines(orders), jn.product_lines(products)
    got = {r.product_id: (r.amounts, r.names) for r in jn.cogroup_order_product(o, p).collect()}
    assert got == {"p1": ([3, 5], ["A", "B"]), "p2": ([], ["C"]), "p9": ([1], [])}
    laid = jn.secondary_sort_order_product(o, p, partitions=3)
    groups = laid.rdd.glom().collect()
    for part in groups:
        ids = [r.product_id for r in part]
        assert ids == sorted(ids)
    seen = {}
    for i, part in enumerate(groups):
        for r in part:
            assert seen.setdefault(r.product_id, i) == i
    p1 = [(r.product_name, r.order_id, r.pos) for r in laid.where("product_id = 'p1'").orderBy("pos").collect()]
    assert p1 == [("B", None, 1), ("A", None, 2), ("", "1", 3), ("", "2", 4)]
    last_wins = {r.order_id: r.product_name for r in jn.order_product_map_join(o, p).collect()}
    assert last_wins == {"1": "A", "2": "A", "3": None}


def test_registered_table_function_equals_dataframe_split(spark):
    from kestrel.functions.sql_functions import register_regex_split

    register_regex_split(spark, "regex_split_test")
    rows = [("w", 1, "a,,b,"), ("w", 2, ""), ("w", 3, ",,"), ("w", 4, ",x")]
    df = spark.createDataFrame(rows, LINES)
    df.createOrReplaceTempView("split_src_test")
    via_sql = spark.sql("SELECT l.path, l.line_no, t.pos, t.token FROM split_src_test l, LATERAL regex_split_test(l.line, ',') t")
    got = sorted(tuple(r) for r in via_sql.collect())
    assert got == sorted(tuple(r) for r in tx.regex_split_rows(df, ",").collect())
    assert ("w", 3) not in {(r[0], r[1]) for r in got}
