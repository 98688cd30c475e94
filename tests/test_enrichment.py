"""City and product enrichment, area rankings and the city remark."""

from __future__ import annotations

import pytest

from kestrel.operators import enrichment as en
from kestrel.plans import enrichment_jobs as jobs
from oracle import assert_matches

CASES = [
    ("clicks_star_join", en.CLICKS_STAR_JOIN_SQL),
    ("area_top_products", en.AREA_TOP_PRODUCTS_SQL),
    ("area_top_products_city_remark", en.AREA_TOP_PRODUCTS_CITY_REMARK_SQL),
    ("join_inner_city", en.JOIN_INNER_CITY_SQL),
    ("join_left_city", en.JOIN_LEFT_CITY_SQL),
    ("join_right_city", en.JOIN_RIGHT_CITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_matches(getattr(jobs, name)(spark, d), sql, d)


@pytest.mark.parametrize(
    "cities,expected",
    [(["a", "a", "b"], "a:66% b:33% "), (["a", "b", "c"], "a:33% b:33% 其他:34%"), (["z"], "z:100% ")],
)
def test_city_remark_examples(spark, cities, expected):
    actions = spark.createDataFrame([(ord(c), 7) for c in cities], "city_id bigint, click_product_id bigint")
    names = spark.createDataFrame([(ord(c), c, "North") for c in "abcz"], "city_id bigint, city_name string, area string")
    products = spark.createDataFrame([(7, "p")], "product_id bigint, product_name string")
    row = en.city_remark(en.clicks_per_city(actions, names, products)).first()
    assert (row.click_count, row.city_remark) == (len(cities), expected)


def test_remark_report_reads_the_log_once(spark, sf_mid):
    plan = jobs.area_top_products_city_remark(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial")[0].count("FileScan") == 3


def test_competition_rank_keeps_ties(spark):
    counts = spark.createDataFrame(
        [("N", "a", 5), ("N", "b", 4), ("N", "c", 4), ("N", "d", 3), ("N", "e", 2)], "area string, product_name string, click_count bigint"
    )
    got = sorted((r.product_name, r.rank) for r in en._rank_in_area(counts, 3).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]
    got4 = sorted((r.product_name, r.rank) for r in en._rank_in_area(counts, 4).collect())
    assert got4 == [("a", 1), ("b", 2), ("c", 2), ("d", 4)]
