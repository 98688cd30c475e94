"""Results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest

from kestrel.plans import clickstream_jobs, document_jobs, enrichment_jobs, layout_jobs, message_jobs, store_jobs
from oracle import rows_of, same_multiset

JOBS = [
    clickstream_jobs.hot_category_top_sessions, clickstream_jobs.page_flow_conversion,
    enrichment_jobs.area_top_products_city_remark, message_jobs.max_then_sum_by_key,
    layout_jobs.zip_by_position, layout_jobs.select_slice, layout_jobs.group_collect_post_ids,
    store_jobs.cells_get, store_jobs.feed_inbox, document_jobs.term_search_paged,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_with_3_and_17_partitions(spark, odd_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(job(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of(job(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_multiset(a, b)
