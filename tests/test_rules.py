"""Business rules of enrichment, profiles and reports on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import profile as P
from tallyspark.operators import reports as R
from tallyspark.operators.enrich import enrich, order_lines
from tallyspark.schema import ENRICHED_COLUMNS, ORDER_LINE_COLUMNS, RAW_SALES_SCHEMA
from tests.fixtures import edge, empty, sample

D = Decimal


def col(df, name):
    return [r[name] for r in df.collect()]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sample_tiers_and_weekdays(spark):
    out = enrich(sample(spark)).orderBy("order_id")
    assert col(out, "day_of_week") == [2, 2, 3, 3, 4, 4, 5, 5, 6, 6]
    assert col(out, "order_size") == [
        "Small", "Large", "Small", "Small", "Medium", "Large", "Small", "Small", "Medium", "Small"
    ]
    assert col(out, "price_category") == [
        "Premium", "Budget", "Premium", "Standard", "Budget", "Budget", "Budget", "Standard", "Budget", "Standard"
    ]
    assert out.columns == list(ENRICHED_COLUMNS)
    types = dict(out.dtypes)
    assert types["total_amount"] == "decimal(23,2)"
    assert types["year"] == types["month"] == types["day_of_week"] == "int"
    assert types["processed_at"] == "timestamp"


def test_sample_reports(spark):
    df = sample(spark)
    assert rows(P.value_counts(df)) == [("Electronics", 6), ("Furniture", 2), ("Office", 2)]
    assert rows(P.date_range(df)) == [(dt.date(2024, 1, 15), dt.date(2024, 1, 19))]
    (mn, mx, avg, total), = rows(R.amount_stats(df))
    assert (mn, mx, total) == (D("35.00"), D("1100.00"), D("3654.88"))
    assert avg == pytest.approx(365.488)
    country = rows(R.sales_by_country(df))
    assert [(c, n, s) for c, n, s, _ in country] == [
        ("Chile", 3, D("1699.96")), ("Spain", 4, D("1140.05")), ("Peru", 3, D("814.87"))
    ]
    assert [a for *_, a in country] == pytest.approx([566.6533333, 285.0125, 271.6233333])
    assert rows(R.sales_by_category(df)) == [
        ("Electronics", 6, D("2861.84"), 25), ("Furniture", 2, D("699.99"), 3), ("Office", 2, D("93.05"), 19)
    ]
    assert rows(P.top_category(df)) == [("Electronics", 6, 0.6)]
    assert rows(R.size_distribution(df)) == [("Large", 2), ("Medium", 2), ("Small", 6)]


def test_edge_rows(spark):
    df = edge(spark)
    out = enrich(df).collect()
    assert [r["total_amount"] for r in out] == [D("100.00"), D("100.00"), D("700.00"), None, None, D("-100.00"), D("0.00")]
    assert [r["day_of_week"] for r in out] == [1, 7, 5, 1, None, 2, 2]
    assert [r["order_size"] for r in out] == ["Large", "Medium", "Small", "Small", "Medium", "Small", "Small"]
    assert [r["price_category"] for r in out] == ["Budget", "Budget", "Premium", "Premium", "Budget", "Budget", "Budget"]
    assert rows(P.value_counts(df)) == [("X", 3), ("Y", 2), ("Z", 1), (None, 1)]
    assert rows(P.null_counts(df)) == [(1,) * 8]
    (mn, mx, avg, total), = rows(R.amount_stats(df))
    assert (mn, mx, avg, total) == (D("-100.00"), D("700.00"), 160.0, D("800.00"))
    assert rows(R.sales_by_country(df)) == [
        ("Chile", 2, D("900.00"), 300.0), ("Spain", 1, D("0.00"), 0.0), (None, 1, D("-100.00"), -100.0), ("Peru", 2, None, None)
    ]
    assert rows(R.sales_by_category(df)) == [
        ("X", 2, D("900.00"), 16), ("Z", 1, D("0.00"), 0), (None, 1, D("-100.00"), -2), ("Y", 2, None, 7)
    ]
    recon = R.reconcile_reports(df).first()
    assert recon["balanced"] and recon["row_count"] == 7 and recon["total_revenue"] == D("800.00")


def test_empty_input(spark):
    df = empty(spark)
    assert rows(P.row_count(df)) == [(0,)]
    assert rows(P.null_counts(df)) == [(0,) * 8]
    assert rows(P.date_range(df)) == [(None, None)]
    assert rows(R.amount_stats(df)) == [(None, None, None, None)]
    assert R.sales_by_country(df).count() == 0
    assert R.size_distribution(df).count() == 0
    assert P.top_category(df).count() == 0
    assert rows(R.reconcile_reports(df)) == [(0, 0, 0, None, None, None, True)]


def test_nan_price_is_premium_and_not_null(spark):
    df = sample(spark).withColumn("price", F.col("price").cast("double"))
    df = df.withColumn("price", F.when(F.col("order_id") == 1, F.lit(float("nan"))).otherwise(F.col("price")))
    out = enrich(df).where(F.col("order_id") == 1).first()
    assert out["price_category"] == "Premium"
    assert P.null_counts(df).first()["price"] == 0
    stats = R.amount_stats(df).first()
    assert stats["total_revenue"] != stats["total_revenue"]  # NaN


def test_odd_column_names_and_replaced_columns(spark):
    df = sample(spark).withColumn("a.b", F.lit(None).cast("string")).withColumn("YEAR", F.lit(1))
    out = enrich(df)
    assert [c.lower() for c in out.columns].count("year") == 1
    assert out.columns.index("a.b") == 8
    assert [c.lower() for c in out.columns].index("year") == 9
    assert set(r[9] for r in out.collect()) == {2024}
    nulls = P.null_counts(df).first()
    assert nulls["a.b"] == 10


def test_fixed_processing_time(spark):
    at = dt.datetime(2024, 2, 1, 12, 0, 0)
    out = enrich(sample(spark), at=at)
    assert set(col(out, "processed_at")) == {at}
    live = enrich(sample(spark))
    stamps = set(col(live, "processed_at"))
    assert len(stamps) == 1


def test_order_lines_and_month_reports(spark):
    df = edge(spark)
    assert order_lines(enrich(df)).columns == list(ORDER_LINE_COLUMNS)
    months = rows(R.sales_by_month(df))
    assert months[-1][:2] == (None, None)
    assert (2024, 2, 0, D("700.00"), 1) in months
    week = rows(R.sales_by_day_of_week(df))
    assert [w[0] for w in week] == [1, 2, 5, 7, None]
    matrix = rows(R.size_price_matrix(df))
    assert sum(m[2] for m in matrix) == 7
    totals = {r["customer_id"]: r for r in R.customer_totals(df).collect()}
    assert totals[None]["num_orders"] == 1 and totals[1]["total_sales"] == D("200.00")
    orders = {r["order_id"]: r for r in R.order_totals(df).collect()}
    assert None not in orders and orders[1]["row_count"] == 2 and orders[1]["total_units"] == 15


def test_report_bundle_equals_single_reports(spark, odd_dir):
    from tallyspark.sources.folder import order_rows

    df = order_rows(spark, odd_dir)
    bundle = R.report_bundle(df, materialize=True)
    singles = {
        "category_counts": P.value_counts(df),
        "amount_stats": R.amount_stats(df),
        "order_size_distribution": R.size_distribution(df),
        "sales_by_country": R.sales_by_country(df),
        "sales_by_category": R.sales_by_category(df),
    }
    for name, single in singles.items():
        assert bundle[name].columns == single.columns, name
        assert rows(bundle[name]) == rows(single), name
    empty_bundle = R.report_bundle(empty(spark))
    assert rows(empty_bundle["amount_stats"]) == [(None, None, None, None)]
    assert empty_bundle["sales_by_country"].count() == 0


def test_thresholds_can_be_set(spark):
    from tallyspark.functions.sales import order_size, price_category

    out = sample(spark).select(
        "order_id", order_size(medium=2, large=5).alias("s"), price_category(standard=50, premium=1000).alias("p")
    ).orderBy("order_id")
    assert col(out, "s")[:5] == ["Small", "Large", "Small", "Medium", "Large"]
    assert col(out, "p")[:5] == ["Premium", "Budget", "Standard", "Standard", "Budget"]


def test_month_growth_compares_adjacent_months_only(spark):
    from tallyspark.operators.reports import category_month_growth

    months = ["1970-01-01", "2025-11-30", "2025-12-01", "2026-01-31", "2026-03-01"]
    rows = [(i, dt.date.fromisoformat(d), 1, "P", "C", i + 1, Decimal("1.00"), "Peru") for i, d in enumerate(months)]
    growth = category_month_growth(spark.createDataFrame(rows, RAW_SALES_SCHEMA)).collect()
    assert [row["sales_change"] for row in growth] == [None, None, 1, 1, None]


def test_repeats_conflicts_and_quarantine_by_hand(spark):
    from tallyspark.operators import quality

    row = lambda oid, quantity, price="1.00": (oid, dt.date(2026, 1, 1), 1, "P", "C", quantity, None if price is None else Decimal(price), "Peru")
    raw = spark.createDataFrame([row(1, 1), row(1, 1), row(2, 1), row(2, 3), row(None, 1), row(4, 1, None)], RAW_SALES_SCHEMA)
    assert quality.distinct_rows(raw).count() == 5
    assert [r["order_id"] for r in quality.conflicting_order_ids(raw).collect()] == [2]
    assert sorted(r["order_id"] for r in quality.passing_rows(raw).collect()) == [1, 1, 2, 2]
    assert sorted((r["order_id"] or 0) for r in quality.quarantined_rows(raw).collect()) == [0, 4]


def test_spellings_and_outliers_by_hand(spark):
    from tallyspark.operators import quality

    row = lambda country, price: (1, None, 1, "P", None, 1, price and Decimal(price), country)
    raw = spark.createDataFrame(
        [row("Perú", "10.00"), row(" PERU\u0301\t", "10.00"), row("Peru", "100.00"), row("", "100.01"), row("\u00a0", "0.99"), row("Perú", None)],
        RAW_SALES_SCHEMA,
    )
    variants = {r["value"]: (r["row_count"], r["spelling"], r["variants"]) for r in quality.text_variants(raw).collect()}
    assert variants == {"Perú": (2, "perú", 2), " PERU\u0301\t": (1, "perú", 2), "Peru": (1, "peru", 1), "": (1, "", 2), "\u00a0": (1, "", 2)}
    assert sorted(str(r["price"]) for r in quality.price_outliers(raw).collect()) == ["0.99", "100.01"]
