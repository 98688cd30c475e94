"""Clickstream reports: DuckDB reference SQL, laws and hand-made odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators import clickstream as cs
from kestrel.plans import clickstream_jobs as jobs
from oracle import assert_matches, rows_of, same_multiset

CASES = [
    ("category_counts_exclusive", cs.CATEGORY_COUNTS_EXCLUSIVE_SQL),
    ("category_counts_independent", cs.CATEGORY_COUNTS_INDEPENDENT_SQL),
    ("hot_categories_top10", cs.HOT_CATEGORIES_TOP10_SQL),
    ("hot_category_top_sessions", cs.HOT_CATEGORY_TOP_SESSIONS_SQL),
    ("page_flow_conversion", cs.PAGE_FLOW_CONVERSION_SQL),
    ("page_path_conversion", cs.PAGE_PATH_CONVERSION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, sf_mid, name, sql):
    assert_matches(getattr(jobs, name)(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_matches(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


COLS = (
    "date string, user_id bigint, session_id string, page_id bigint, action_time string, search_keyword string, "
    "click_category_id bigint, click_product_id bigint, order_category_ids string, order_product_ids string, "
    "pay_category_ids string, pay_product_ids string, city_id bigint"
)


def _row(session, page, t, click=-1, orders="null", pays="null", kw="null"):
    return ("2024-03-01", 1, session, page, t, kw, click, click, orders, orders, pays, pays, 1)


def test_exclusive_counts_one_kind_per_row(spark):
    rows = [
        _row("s", 1, "2024-03-01 00:00:01", click=7, orders="7,8"),  # click wins over the order list
        _row("s", 1, "2024-03-01 00:00:02", orders="8,8,9", pays="9"),  # order wins over the payment list
        _row("s", 1, "2024-03-01 00:00:03", pays="9"),
        _row("s", 1, "2024-03-01 00:00:03", pays="9"),  # repeated row counts again
    ]
    df = spark.createDataFrame(rows, COLS)
    got = {r.category_id: (r.clicks, r.orders, r.pays) for r in cs.category_counts_exclusive(df).collect()}
    assert got == {7: (1, 0, 0), 8: (0, 2, 0), 9: (0, 1, 2)}
    ind = {r.category_id: (r.clicks, r.orders, r.pays) for r in cs.category_counts_independent(df).collect()}
    assert ind == {7: (1, 1, 0), 8: (0, 3, 0), 9: (0, 1, 3)}


def test_bad_list_token_fails_the_job(spark):
    df = spark.createDataFrame([_row("s", 1, "2024-03-01 00:00:01", orders="7,x")], COLS)
    with pytest.raises(Exception):
        cs.category_counts_exclusive(df).collect()


def test_bad_time_fails_normalize(spark):
    df = spark.createDataFrame([_row("s", 1, "not a time")], COLS)
    with pytest.raises(Exception):
        cs.normalize_actions(df).collect()


def test_normalize_sentinels_and_lists(spark):
    df = spark.createDataFrame([_row("s", 1, "2024-03-01 23:59:59", orders="3,3,4", kw=" Padded ")], COLS)
    r = cs.normalize_actions(df).first()
    assert r.click_category_id is None and r.pay_category_ids is None
    assert r.order_category_ids == [3, 3, 4] and r.search_keyword == " Padded "
    assert str(r.action_time) == "2024-03-01 23:59:59"


def test_laws_exclusive_equals_independent_on_single_kind_rows(spark, sf_mid):
    actions = spark.read.parquet(f"{sf_mid}/visit_actions.parquet")
    click = F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1)
    order = F.col("order_category_ids").isNotNull() & (F.col("order_category_ids") != "null")
    pay = F.col("pay_category_ids").isNotNull() & (F.col("pay_category_ids") != "null")
    single = actions.where(click.cast("int") + order.cast("int") + pay.cast("int") <= 1)
    assert same_multiset(rows_of(cs.category_counts_exclusive(single)), rows_of(cs.category_counts_independent(single)))


def test_hops_cross_time_buckets_and_keep_detours(spark):
    rows = [
        _row("a", 1, "2024-03-01 00:00:59"),
        _row("a", 9, "2024-03-01 00:01:00"),  # next minute: the hop crosses a bucket boundary
        _row("a", 2, "2024-03-01 00:01:00"),  # same second: page 2 comes before page 9
        _row("a", 2, "2024-03-02 00:00:00"),  # the session crosses midnight
        _row("b", 3, "2024-03-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, COLS)
    hops = sorted((r.from_page, r.to_page) for r in cs.page_hops(df).collect())
    assert hops == [(1, 2), (2, 9), (9, 2)]
    path = {(r.from_page, r.to_page): (r.hops, r.visits) for r in cs.page_path_conversion(df, (1, 2, 9)).collect()}
    assert path == {(1, 2): (1, 1), (2, 9): (1, 2)}
    detour = spark.createDataFrame([_row("c", 1, "2024-03-01 00:00:01"), _row("c", 9, "2024-03-01 00:00:02"),
                                    _row("c", 2, "2024-03-01 00:00:03")], COLS)
    assert cs.page_path_conversion(detour, (1, 2)).count() == 0


def test_result_does_not_depend_on_partitioning(spark, sf_mid):
    actions = spark.read.parquet(f"{sf_mid}/visit_actions.parquet")
    a = rows_of(cs.page_flow_conversion(actions))
    b = rows_of(cs.page_flow_conversion(actions.repartition(13)))
    assert same_multiset(a, b)


def test_flagship_plan_has_no_python_and_no_cartesian(spark, sf_mid):
    plan = jobs.hot_category_top_sessions(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Cartesian" not in plan and "BroadcastNestedLoop" not in plan


def test_bad_rows_can_be_dropped_instead(spark):
    df = spark.createDataFrame(
        [_row("s", 1, "2024-03-01 00:00:01", orders="7,x"), _row("s", 1, "bad time"), _row("s", 2, "2024-03-01 00:00:02", orders="3")], COLS
    )
    got = cs.normalize_actions(df, on_bad="drop").collect()
    assert [(r.page_id, r.order_category_ids) for r in got] == [(2, [3])]
