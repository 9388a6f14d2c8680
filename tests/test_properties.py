"""Properties over random sales tables: nothing is lost, reports agree, partitioning is irrelevant."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.operators import reports as R
from tallyspark.operators.enrich import enrich
from tallyspark.schema import RAW_SALES_SCHEMA



def maybe(strategy):
    return st.one_of(st.none(), strategy)


sales_row = st.tuples(
    maybe(st.integers(1, 20)),
    maybe(st.dates(dt.date(1970, 1, 1), dt.date(2099, 12, 31))),
    maybe(st.integers(1, 5)),
    maybe(st.sampled_from(["A", "b", "A ", ""])),
    maybe(st.sampled_from(["Electronics", "electronics", "Office", ""])),
    maybe(st.integers(-50, 50_000)),
    maybe(st.decimals(Decimal("-5"), Decimal("99999.99"), places=2, allow_nan=False, allow_infinity=False)),
    maybe(st.sampled_from(["Perú", "Peru", " Chile", "EEUU"])),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sales_row, max_size=40))
def test_reports_agree(spark, rows):
    df = spark.createDataFrame(rows, RAW_SALES_SCHEMA)
    assert enrich(df).count() == len(rows)
    recon = R.reconcile_reports(df).first()
    assert recon["balanced"] and recon["row_count"] == len(rows)
    assert sum(r["count"] for r in R.size_distribution(df).collect()) == len(rows)
    expected_total = sum((q * p for _, _, _, _, _, q, p, _ in rows if q is not None and p is not None), Decimal(0))
    assert (recon["total_revenue"] or Decimal(0)) == expected_total
    shuffled = df.repartition(5)
    assert sorted(map(tuple, R.sales_by_country(shuffled).collect()), key=repr) == sorted(
        map(tuple, R.sales_by_country(df).collect()), key=repr
    )
