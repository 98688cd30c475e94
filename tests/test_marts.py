"""Marts, profiles and reports against reference SQL, and the cases the given tables lack."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators import baskets, keywords, marts, profiles, suggestions, video_links, visits
from kestrel.plans import clickstream_jobs, mart_jobs, store_jobs, text_jobs
from oracle import assert_matches

JOBS = [
    (mart_jobs.product_mart_build, marts.PRODUCT_MART_SQL),
    (mart_jobs.user_profile_build, profiles.USER_PROFILES_SQL),
    (clickstream_jobs.page_visit_report, visits.PAGE_VISIT_REPORT_SQL),
    (clickstream_jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (clickstream_jobs.daily_top_keywords, keywords.DAILY_TOP_KEYWORDS_SQL),
    (store_jobs.follow_suggestions, suggestions.FOLLOW_SUGGESTIONS_SQL),
    (text_jobs.video_category_links, video_links.VIDEO_CATEGORY_LINKS_SQL),
]


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_equals_reference_sql(spark, request, job, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches(job(spark, tables_dir), sql, tables_dir)


ACTIONS = "date string, city_id bigint, click_product_id bigint, order_product_ids string, pay_product_ids string"


def test_mart_keeps_bad_rows_apart_and_replaces_only_loaded_dates(spark, tmp_path):
    cities = spark.createDataFrame([(1, "north")], "city_id bigint, area string")
    products = spark.createDataFrame([(7, "tea")], "product_id bigint, product_name string")
    mart = str(tmp_path / "mart")

    def load(rows, name):
        good, bad = marts.stage_actions(spark.createDataFrame(rows, ACTIONS), str(tmp_path / name))
        marts.load_mart(marts.product_counts(good, cities, products), good, mart)
        return [tuple(r) for r in bad.collect()]

    bad = [("d1", 1, 7, "7,x", "null"), ("d1", None, 7, None, "99999999999999999999"), ("d1", 1, 7, "", None)]
    assert sorted(load([("d1", 1, 7, "7,7,8", "null"), ("d2", None, -1, "null", "9"), ("d3", 1, 7, None, None), *bad], "a"), key=str) == sorted(bad, key=str)
    first = {("d1", "north", 7, "tea", 1, 2, 0), ("d1", "north", 8, "unknown", 0, 1, 0), ("d2", "unknown", 9, "unknown", 0, 0, 1)}
    assert {tuple(r) for r in marts.read_mart(spark, mart).collect()} == first | {("d3", "north", 7, "tea", 1, 0, 0)}

    # The second load covers d2 with another row and d3 without any.
    load([("d2", 1, 7, None, None), ("d3", 1, -1, None, None)], "b")
    kept = {r for r in first if r[0] == "d1"}
    assert {tuple(r) for r in marts.read_mart(spark, mart).collect()} == kept | {("d2", "north", 7, "tea", 1, 0, 0)}


def test_long_orders_give_the_same_pairs_in_blocks(spark):
    orders = spark.createDataFrame([("1,2,3,4,5,6,7,8,9,9",), ("3",), ("9,1",), ("null",), (None,)], "order_product_ids string")
    whole, blocks = (sorted(tuple(r) for r in baskets.products_bought_together(orders, n).collect()) for n in (64, 2))
    assert whole == blocks and len(whole) == 36
    assert (1, 9, 2, 2, 2, 2 * 3 / 4) in whole


def test_wrong_product_id_fails_the_basket_job(spark):
    with pytest.raises(Exception, match="invalid order_product_ids"):
        baskets.products_bought_together(spark.createDataFrame([("1,a",)], "order_product_ids string")).collect()


def test_followers_in_slices_give_the_same_suggestions(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/follow_events.parquet")
    edges = events.select("follower", "followee").distinct()
    whole, sliced = (sorted(tuple(r) for r in suggestions.follow_suggestions(edges, 10, n).collect()) for n in (100_000, 3))
    assert whole == sliced and whole


def test_wrong_time_fails_the_page_report(spark):
    rows = spark.createDataFrame([("s", 1, "2024-03-01 24:00:00")], "session_id string, page_id bigint, action_time string")
    with pytest.raises(Exception, match="invalid action_time"):
        visits.page_visit_report(rows).collect()


def test_page_report_across_minutes_and_midnight(spark):
    rows = [("a", 1, "2024-03-01 23:59:10"), ("a", 2, "2024-03-01 23:59:50"), ("a", 1, "2024-03-02 00:01:00"), ("b", 2, "2024-03-01 10:00:00")]
    rows += [("c", 3, "2024-03-01 10:00:00")] * 2
    report = visits.page_visit_report(spark.createDataFrame(rows, "session_id string, page_id bigint, action_time string"))
    assert sorted(tuple(r) for r in report.collect()) == [(1, 2, 1, 1, 0, 40, 0.5), (2, 2, 1, 1, 1, 70, 0.5), (3, 2, 1, 1, 0, 0, 0.5)]


def test_keywords_differ_by_accents_not_by_case_or_spacing(spark):
    written = ["Café  Crème", "　café crème ", "cafe creme", "　", "null", None]
    rows = spark.createDataFrame([("d", i, k) for i, k in enumerate(written)], "date string, user_id bigint, search_keyword string")
    assert sorted(tuple(r) for r in keywords.daily_top_keywords(rows).collect()) == [("d", "cafe creme", 1, 1, 2), ("d", "café crème", 2, 2, 1)]


def test_profiles_have_zeros_and_empty_maps(spark):
    actions = spark.createDataFrame([], "user_id bigint, session_id string, click_category_id bigint, order_category_ids string, pay_category_ids string")
    posts = spark.createDataFrame([], "post_id bigint, author bigint")
    follows = spark.createDataFrame([(1, 2, "unfollow", 5)], "follower bigint, followee bigint, action string, s int")
    follows = follows.withColumn("ts", F.timestamp_seconds("s")).drop("s")
    found = profiles.user_profiles(actions, posts, follows).collect()
    assert sorted(tuple(r) for r in found) == [(1, 0, 0, 0, 0, 0, {}), (2, 0, 0, 0, 0, 0, {})]
