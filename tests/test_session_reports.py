"""Session table, retention and keyword conversion: against reference SQL, and on cases the given tables lack."""

from __future__ import annotations

import datetime

import pytest

from kestrel.operators import keywords, retention, sessions
from kestrel.plans import clickstream_jobs, mart_jobs
from oracle import assert_matches

JOBS = [
    (mart_jobs.session_table_build, sessions.SESSION_TABLE_SQL),
    (clickstream_jobs.search_keyword_conversion, keywords.SEARCH_KEYWORD_CONVERSION_SQL),
    (clickstream_jobs.user_retention_cohorts, retention.RETENTION_COHORTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_equals_reference_sql(spark, request, job, sql, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches(job(spark, tables_dir), sql, tables_dir)


ACTIONS = "user_id bigint, session_id string, action_time string, page_id bigint, click_category_id bigint, order_product_ids string, pay_product_ids string"


def test_path_drops_reloads_across_minutes_and_maps_are_never_null(spark):
    rows = [
        (1, "a", "2024-03-01 23:59:59", 5, 3, "7,7,8", None),
        (1, "a", "2024-03-02 00:00:00", 5, 3, "null", "7,8,9"),
        (1, "a", "2024-03-02 00:00:00", 2, -1, None, "null"),
        (1, "a", "2024-03-02 00:01:00", 5, None, None, None),
        (2, "a", "2024-03-01 10:00:00", 1, -1, "null", "4"),
    ]
    found = sorted(tuple(r) for r in sessions.session_table(spark.createDataFrame(rows, ACTIONS)).collect())
    assert found == [
        (1, "a", "2024-03-01 23:59:59", "2024-03-02 00:01:00", [5, 2, 5], {3: 2}, {7: 1}),
        (2, "a", "2024-03-01 10:00:00", "2024-03-01 10:00:00", [1], {}, {}),
    ]


def test_wrong_product_id_fails_the_session_table(spark):
    rows = [(1, "a", "t", 5, 3, "7,", None)]
    with pytest.raises(Exception, match="invalid order_product_ids"):
        sessions.session_table(spark.createDataFrame(rows, ACTIONS)).collect()


def test_orders_go_to_the_last_search_and_ties_to_the_first_keyword(spark):
    rows = [
        ("a", "10:00", "null", "1"),
        ("a", "10:01", "Tea", None),
        ("a", "10:02", "pot", "2"),
        ("a", "10:02", "cup", None),
        ("a", "10:03", " ", "3"),
        ("a", "10:03", None, "3"),
        ("b", "10:04", " tea ", "null"),
        ("c", "10:05", None, "9"),
    ]
    actions = spark.createDataFrame(rows, "session_id string, action_time string, search_keyword string, order_product_ids string")
    found = sorted(tuple(r) for r in keywords.search_keyword_conversion(actions).collect())
    assert found == [("cup", 1, 3, 1, 1, 1.0), ("pot", 1, 0, 1, 0, 0.0), ("tea", 2, 0, 2, 0, 0.0)]


def test_cohorts_count_users_once_a_day(spark):
    rows = [(1, "2024-02-28"), (1, "2024-03-01"), (1, "2024-03-01"), (2, "2024-02-28"), (3, "2024-03-01")]
    found = sorted(tuple(r) for r in retention.retention_cohorts(spark.createDataFrame(rows, "user_id bigint, date string")).collect())
    february, march = datetime.date(2024, 2, 28), datetime.date(2024, 3, 1)
    assert found == [(february, 0, 2, 2, 1.0), (february, 2, 1, 2, 0.5), (march, 0, 1, 1, 1.0)]


@pytest.mark.parametrize("date", ["2024-3-1", "2024-02-30", "2024-03-01 ", "2024-03-01\n", ""])
def test_wrong_date_fails_the_retention_report(spark, date):
    with pytest.raises(Exception, match="invalid date"):
        retention.retention_cohorts(spark.createDataFrame([(1, date)], "user_id bigint, date string")).collect()
