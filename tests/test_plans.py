"""Plan checks: no cartesian products, Python only where it is the point, pruned scans."""

from __future__ import annotations

import pytest

from kestrel.plans import clickstream_jobs, document_jobs, enrichment_jobs, layout_jobs, message_jobs, store_jobs, text_jobs

# Jobs whose plans must stay entirely inside the JVM.
JVM_ONLY = [
    clickstream_jobs.category_counts_exclusive, clickstream_jobs.category_counts_independent,
    clickstream_jobs.hot_categories_top10, clickstream_jobs.hot_category_top_sessions,
    clickstream_jobs.page_flow_conversion, clickstream_jobs.page_path_conversion,
    enrichment_jobs.clicks_star_join, enrichment_jobs.area_top_products, enrichment_jobs.area_top_products_city_remark,
    message_jobs.bucket_max, message_jobs.max_then_sum_by_key, message_jobs.global_totals, message_jobs.take_smallest_k,
    message_jobs.click_json_fields, message_jobs.count_histogram_map,
    text_jobs.word_count, text_jobs.traffic_totals_by_phone, text_jobs.top_ads_per_province,
    text_jobs.order_product_reduce_join, text_jobs.cogroup_order_product, text_jobs.secondary_sort_order_product,
    layout_jobs.zip_by_position, layout_jobs.select_slice, layout_jobs.set_subtract_keep_dups, layout_jobs.group_collect_post_ids,
    store_jobs.cells_scan_latest, store_jobs.follow_edges_current, store_jobs.feed_inbox, store_jobs.feed_timeline,
    document_jobs.docs_bulk_upsert, document_jobs.term_search_paged,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_cartesian_and_no_python(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(clickstream_jobs.hot_categories_top10(spark, sf_small))
    read = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert read and all("search_keyword" not in line and "city_id" not in line for line in read)


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(enrichment_jobs.clicks_star_join(spark, sf_small))
    assert "PushedFilters: [IsNotNull(click_product_id), GreaterThan(click_product_id,-1)" in plan


def test_per_group_limits_run_before_the_shuffle(spark, sf_small):
    plan = _plan(clickstream_jobs.hot_category_top_sessions(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan
