"""Physical plans: enrichment fuses with the scan, reports read only their columns,
filters reach the Parquet scan, and skew-prone steps combine before shuffling."""

from __future__ import annotations

import contextlib
import io

from tallyspark.operators import profile as P
from tallyspark.operators import quality as Q
from tallyspark.operators import reports as R
from tallyspark.operators.enrich import enrich
from tallyspark.operators.feed import upsert_orders
from tallyspark.sources.folder import load_audit, order_feed, order_rows
from tallyspark.sources.tables import latest_loads


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_enrichment_is_one_stage_without_python(spark, small_dir):
    text = plan(enrich(order_rows(spark, small_dir)))
    assert "Exchange" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "WholeStageCodegen" in text or "*(" in text or "Project" in text


def test_reports_prune_columns_and_combine_early(spark, small_dir):
    text = plan(R.sales_by_country(order_rows(spark, small_dir)))
    assert "ReadSchema: struct<order_id:bigint,quantity:int,price:decimal(12,2),country:string>" in text
    assert "partial_sum" in text and "partial_count" in text
    text = plan(P.top_category(order_rows(spark, small_dir)))
    assert "ReadSchema: struct<category:string>" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_required_field_checks_reach_the_scan(spark, small_dir):
    text = plan(Q.passing_rows(order_rows(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(order_date), IsNotNull(quantity), IsNotNull(price)]" in text


def test_reconciliation_is_one_scan(spark, small_dir):
    text = plan(R.reconcile_reports(order_rows(spark, small_dir)))
    scans = [line for line in text.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1
    # The plan lists the last step first: rows are summed up before they are copied into grouping sets.
    tree = text.split("\n\n")[0]
    assert "HashAggregate" in tree[tree.index("Expand"):]


def test_history_limits_before_the_shuffle(spark, small_dir):
    text = plan(latest_loads(load_audit(spark, small_dir)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_merge_keeps_null_ids_out_of_the_join(spark, small_dir):
    text = plan(upsert_orders(enrich(order_rows(spark, small_dir)), order_feed(spark, small_dir)))
    assert "IsNull(order_id)" in text
    assert "LeftAnti" in text
