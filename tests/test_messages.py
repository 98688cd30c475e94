"""Message-log aggregates, the registered average and observed totals."""

from __future__ import annotations

import pytest

from kestrel.operators import messages as mq
from kestrel.plans import message_jobs as jobs
from oracle import assert_matches, rows_of

CASES = [
    ("bucket_max", mq.BUCKET_MAX_SQL),
    ("sum_of_bucket_max", mq.SUM_OF_BUCKET_MAX_SQL),
    ("max_then_sum_by_key", mq.MAX_THEN_SUM_BY_KEY_SQL),
    ("truncated_mean_by_partition", mq.TRUNCATED_MEAN_BY_PARTITION_SQL),
    ("global_totals", mq.GLOBAL_TOTALS_SQL),
    ("observed_totals", mq.GLOBAL_TOTALS_SQL),
    ("take_smallest_k", mq.TAKE_SMALLEST_K_SQL),
    ("click_json_fields", mq.CLICK_JSON_FIELDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_matches(getattr(jobs, name)(spark, d), sql, d)


MSG = "topic string, partition int, offset bigint, key string, value string, timestamp timestamp"


def _msgs(spark, values):
    import datetime

    ts = datetime.datetime(2024, 3, 1)
    return spark.createDataFrame([("numbers", p, o, k, v, ts) for p, o, k, v in values], MSG)


def test_value_filter_and_truncation(spark):
    vals = [(0, 1, "k", "-3"), (0, 2, "k", "-4"), (0, 2, "k", "-4"), (1, 3, None, "20"), (1, 4, None, "10"),
            (1, 5, None, "30"), (1, 6, None, " 7"), (1, 7, None, "12a"), (1, 8, None, ""), (1, 9, None, "NaN")]
    v = mq.numeric_values(_msgs(spark, vals))
    got = {r.partition: (r.n, r.mean) for r in mq.truncated_mean_by_partition(v).collect()}
    assert got == {0: (2, -3), 1: (3, 20)}
    via_sql = {r.partition: (r.n, r.mean) for r in mq.truncated_mean_by_partition(v, use_registered=True).collect()}
    assert via_sql == got


def test_floor_at_zero_and_null_key_group(spark):
    vals = [(0, 1, "a", "-5"), (1, 2, "a", "4"), (0, 3, None, "-1"), (1, 4, None, "-2")]
    v = mq.numeric_values(_msgs(spark, vals), dedupe=False)
    got = {r.key: r.total for r in mq.max_then_sum_by_key(v).collect()}
    assert got == {"a": 4, None: 0}


def test_empty_totals(spark):
    v = mq.numeric_values(_msgs(spark, [(0, 1, "a", "x")]))
    assert rows_of(mq.global_totals(v)) == [(None, 0)]
    assert rows_of(mq.sum_of_bucket_max(v)) == [(None,)]


def test_histogram_map(spark, sf_small):
    m = jobs.count_histogram_map(spark, sf_small).first().counts
    import duckdb

    exp = dict(duckdb.sql(
        f"SELECT topic, count(*) FROM (SELECT DISTINCT topic, \"partition\", \"offset\" FROM '{sf_small}/topic_messages.parquet') GROUP BY 1"
    ).fetchall())
    assert m == exp


def test_click_fields_are_typed(spark):
    import datetime

    ts = datetime.datetime(2024, 3, 1)
    # Made-up click payloads, several deliberately malformed.
    values = ['{"user_id":1,"page_id":2,"action":"view"}', '{"user_id":"12","page_id":2.5,"action":7}', '[{"user_id":1}]',
              'not json', '{"action":null}', '{"page_id":3}']
    msgs = spark.createDataFrame([("clicks", 0, i, None, v, ts) for i, v in enumerate(values)], MSG)
    got = {r.offset: (r.user_id, r.page_id, r.action, r.json) for r in mq.click_json_fields(msgs).collect()}
    assert got == {
        0: (1, 2, "view", '{"user_id":1,"page_id":2,"action":"view"}'),
        1: (None, None, None, "{}"),
        2: (None, None, None, "{}"),
        3: (None, None, None, "{}"),
        4: (None, None, None, "{}"),
        5: (None, 3, None, '{"page_id":3}'),
    }
