"""Reports and profiles match their expected-result SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from tallyspark.operators import enrich as E
from tallyspark.operators import feed as FD
from tallyspark.operators import profile as P
from tallyspark.operators import reports as R
from tallyspark.plans import table_jobs as T
from tests.compare import assert_same_rows

CASES = [
    (E.line_amount_job, E.LINE_AMOUNT_SQL, False),
    (E.order_year_job, E.ORDER_YEAR_SQL, False),
    (E.order_month_job, E.ORDER_MONTH_SQL, False),
    (E.order_weekday_job, E.ORDER_WEEKDAY_SQL, False),
    (E.order_size_job, E.ORDER_SIZE_SQL, False),
    (E.price_category_job, E.PRICE_CATEGORY_SQL, False),
    (E.order_lines_job, E.ORDER_LINES_SQL, False),
    (P.row_count_job, P.ROW_COUNT_SQL, True),
    (P.null_profile_job, P.NULL_COUNTS_SQL, True),
    (P.date_range_job, P.DATE_RANGE_SQL, True),
    (P.category_counts_job, P.CATEGORY_COUNTS_SQL, True),
    (P.top_category_job, P.TOP_CATEGORY_SQL, True),
    (R.amount_stats_job, R.AMOUNT_STATS_SQL, True),
    (R.sales_by_country_job, R.SALES_BY_COUNTRY_SQL, True),
    (R.sales_by_category_job, R.SALES_BY_CATEGORY_SQL, True),
    (R.size_distribution_job, R.SIZE_DISTRIBUTION_SQL, True),
    (R.price_distribution_job, R.PRICE_DISTRIBUTION_SQL, True),
    (R.size_price_matrix_job, R.SIZE_PRICE_MATRIX_SQL, True),
    (R.sales_by_month_job, R.SALES_BY_MONTH_SQL, True),
    (R.sales_by_day_of_week_job, R.SALES_BY_DAY_OF_WEEK_SQL, True),
    (R.sales_by_country_category_job, R.SALES_BY_COUNTRY_CATEGORY_SQL, True),
    (R.order_totals_job, R.ORDER_TOTALS_SQL, False),
    (R.customer_totals_job, R.CUSTOMER_TOTALS_SQL, False),
    (R.reconcile_reports_job, R.RECONCILIATION_SQL, True),
    (R.returns_by_category_job, R.RETURNS_BY_CATEGORY_SQL, True),
    (R.category_month_growth_job, R.CATEGORY_MONTH_GROWTH_SQL, True),
    (FD.batch_profile_job, FD.BATCH_PROFILE_SQL, True),
    (FD.restated_sales_job, FD.RESTATED_SALES_SQL, True),
    (T.order_history_job, FD.ORDER_HISTORY_SQL, False),
    (R.customer_cohorts_job, R.CUSTOMER_COHORTS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql, ordered=ordered)
