"""The upload job on small files made up for the test: totals, quarantine, and files loaded once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.plans.incremental import shown_rows
from tallyspark.plans.uploads import load_uploads, upload_load_job
from tallyspark.sources.csv_upload import parse_lines, rejected_lines
from tallyspark.sources.folder import upload_lines
from tallyspark.sources.tables import fresh_database, load_history

HEADER = "order_id,order_date,customer_id,product_name,category,quantity,price,country"
FILES = {
    "a.csv": [HEADER, "1,2024-01-15,7,Lamp,Home,2,10.50,Chile", "1,2024-01-15,7,Lamp,Home,2,10.50,Chile", "", "2,2024-01-15,7,Lamp,Home,two,1.00,Peru"],
    "b.csv": [HEADER],
    "c.csv": ["﻿" + HEADER + "\r", '3,,,"Lamp, red",Home,,1.00,\r', "4,2024-01-15,7\r"],
}


def _lines(spark, *names):
    rows = [(name, i, line) for name in names for i, line in enumerate(FILES[name], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_each_file_is_loaded_once_with_its_totals(spark):
    database = fresh_database(spark)
    table, totals, rejects = (f"{database}.{name}" for name in ("target", "totals", "rejects"))
    assert load_uploads(spark, _lines(spark, "a.csv", "b.csv"), table, totals, rejects).rows_written == 2
    assert load_uploads(spark, _lines(spark, "a.csv", "b.csv", "c.csv"), table, totals, rejects).rows_written == 1
    assert load_uploads(spark, _lines(spark, *FILES), table, totals, rejects) is None
    assert spark.table(table).count() == 3
    assert sorted(map(tuple, shown_rows(spark, totals, table).collect())) == [
        ("a.csv", 3, 2, 1, 4, Decimal("42.00")), ("b.csv", 0, 0, 0, None, None), ("c.csv", 2, 1, 1, None, None)
    ]
    assert sorted(map(tuple, shown_rows(spark, rejects, table).collect())) == [("a.csv", 5, 8, ["quantity"]), ("c.csv", 3, 3, [])]
    assert load_history(spark, table).count() == 2


def test_totals_agree_with_the_line_reports(spark, small_dir):
    lines = upload_lines(spark, small_dir)
    sums = upload_load_job(spark, small_dir).agg(F.count("*"), F.sum("data_lines"), F.sum("rejected_lines"), F.sum("loaded_rows")).first()
    everything, rejected = parse_lines(lines).count(), rejected_lines(lines).count()
    assert tuple(sums) == (lines.select("file_name").distinct().count(), everything, rejected, everything - rejected)
