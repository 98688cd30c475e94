"""City reports and the lookup with a default against reference SQL."""

import pytest

from kestrel.operators import city_reports
from kestrel.operators.joins import ORDER_PRODUCT_LOOKUP_SQL
from kestrel.plans import clickstream_jobs, text_jobs
from oracle import assert_matches


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_equals_reference_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches(clickstream_jobs.city_activity_series(spark, tables_dir), city_reports.CITY_ACTIVITY_SERIES_SQL, tables_dir)
    assert_matches(clickstream_jobs.city_category_interest(spark, tables_dir), city_reports.CITY_CATEGORY_INTEREST_SQL, tables_dir)
    assert_matches(text_jobs.order_product_lookup(spark, tables_dir), ORDER_PRODUCT_LOOKUP_SQL, tables_dir)
