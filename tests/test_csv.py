"""CSV uploads: the Spark parse equals a plain-Python parse of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import tempfile
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.schema import RAW_COLUMNS
from tallyspark.sources import csv_upload as C
from tallyspark.sources.folder import upload_lines
from tests.compare import assert_same_rows

INT = re.compile(r"-?[0-9]+")
PRICE = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def py_value(name, text):
    """The typed value of one field by the upload rules, or (None, failed?)."""
    if text is None or text == "":
        return None, False
    if name in ("order_id", "customer_id", "quantity"):
        if INT.fullmatch(text):
            v = int(text)
            limit = 2**31 if name == "quantity" else 2**63
            if -limit <= v < limit:
                return v, False
        return None, True
    if name == "price":
        if PRICE.fullmatch(text):
            v = Decimal(text).quantize(Decimal("0.01"))
            if abs(v) < Decimal("1e10"):
                return v, False
        return None, True
    if name == "order_date":
        if DATE.fullmatch(text):
            try:
                return dt.date.fromisoformat(text), False
            except ValueError:
                pass
        return None, True
    return text, False


def py_parse(lines):
    """(rows, rejects) from (file_name, line_no, line) tuples, by the upload rules."""
    rows, rejects = [], []
    for file_name, line_no, line in sorted(lines):
        text = line.removeprefix("﻿").removesuffix("\r")
        if line_no == 1 or all(c <= " " for c in text):  # blank, as in a file read
            continue
        fields = next(csv.reader([text]))
        padded = (fields + [None] * 8)[:8]
        typed = [py_value(n, v) for n, v in zip(RAW_COLUMNS, padded)]
        rows.append(tuple(v for v, _ in typed))
        bad = [n for n, (_, failed) in zip(RAW_COLUMNS, typed) if failed]
        if len(fields) != 8 or bad:
            rejects.append((file_name, line_no, len(fields), bad))
    return rows, rejects


def key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_line_parse_and_rejects_match_python(spark, request, which):
    lines_df = upload_lines(spark, request.getfixturevalue(which))
    lines = [tuple(r) for r in lines_df.collect()]
    rows, rejects = py_parse(lines)
    got_rows = [tuple(r) for r in C.parse_lines(lines_df).collect()]
    assert sorted(got_rows, key=key) == sorted(rows, key=key)
    got_rejects = sorted((r[0], r[1], r[2], list(r[3])) for r in C.rejected_lines(lines_df).collect())
    assert got_rejects == sorted(rejects)


def test_folder_read_matches_line_parse(spark, small_dir):
    lines_df = upload_lines(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="uploads-")
    for file_name, group in _files(lines_df).items():
        with open(os.path.join(folder, file_name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(group))
    from_files = sorted((tuple(r) for r in C.read_sales_csv(spark, folder).collect()), key=key)
    from_lines = sorted((tuple(r) for r in C.parse_lines(lines_df).collect()), key=key)
    assert from_files == from_lines


def _files(lines_df):
    files = {}
    for r in lines_df.orderBy("file_name", "line_no").collect():
        files.setdefault(r["file_name"], []).append(r["line"])
    return files


def test_awkward_lines(spark):
    # Lines made up for the test.
    text = "\n".join(
        [
            "﻿order_id,order_date,customer_id,product_name,category,quantity,price,country\r",
            '1,2024-01-15,101,"Cable, 15"" ""ed""",Electronics,12,7.49,Peru\r',
            "\r",
            '2,15/01/2024,102,X,Y,3.0,"1,100.00",Chile\r',
            "3,2024-01-16\r",
            "4,2024-02-30,1,P,C,5,$45.00,Peru,extra\r",
            "5,2024-01-16,1, P ,C,-5,45,\r",
            "6,2024-01-16,1,P,C,N/A,45.5,Perú\r",
        ]
    )
    folder = tempfile.mkdtemp(prefix="uploads-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    got = {r["order_id"]: r for r in C.read_sales_csv(spark, folder).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[1]["product_name"] == 'Cable, 15" "ed"' and got[1]["price"] == Decimal("7.49")
    assert got[2]["order_date"] is None and got[2]["quantity"] is None and got[2]["price"] is None
    assert got[3]["customer_id"] is None and got[3]["country"] is None
    assert got[4]["order_date"] is None and got[4]["price"] is None and got[4]["country"] == "Peru"
    assert got[5]["product_name"] == " P " and got[5]["price"] == Decimal("45.00") and got[5]["quantity"] == -5
    assert got[6]["quantity"] is None and got[6]["price"] == Decimal("45.50") and got[6]["country"] == "Perú"


def test_field_counts_match_sql(spark, odd_dir):
    counted = C.data_lines(upload_lines(spark, odd_dir)).select(
        "file_name", "line_no", C.field_count(F.col("text")).alias("field_count")
    )
    assert_same_rows(counted, odd_dir, C.DATA_LINE_FIELD_COUNTS_SQL)


field_text = st.text(alphabet=st.sampled_from(list('ab ,"éé-0123456789./$N/A')), max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(field_text, min_size=1, max_size=10), min_size=1, max_size=25))
def test_random_lines_parse_like_python(spark, rows):
    # Lines made up for the test, quoted the way CSV writers quote them.
    lines = [("f.csv", 1, ",".join(RAW_COLUMNS))]
    for i, fields in enumerate(rows, start=2):
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(fields)
        lines.append(("f.csv", i, out.getvalue()))
    lines_df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    expected_rows, expected_rejects = py_parse(lines)
    got_rows = [tuple(r) for r in C.parse_lines(lines_df).collect()]
    assert sorted(got_rows, key=key) == sorted(expected_rows, key=key)
    got_rejects = sorted((r[0], r[1], r[2], list(r[3])) for r in C.rejected_lines(lines_df).collect())
    assert got_rejects == sorted(expected_rejects)


def test_ingest_with_a_declared_schema(spark):
    from tallyspark.sources.tables import fresh_database

    folder = tempfile.mkdtemp(prefix="uploads-")
    # Rows made up for the test.
    with open(os.path.join(folder, "codes.csv"), "w", encoding="utf-8") as f:
        f.write("code,label\n1,one\nx,two\n")
    table = f"{fresh_database(spark)}.codes"
    result = C.ingest_csv(spark, folder, table, schema="code INT, label STRING")
    assert result.rows_written == 2
    assert {tuple(r) for r in spark.table(table).collect()} == {(1, "one"), (None, "two")}


def test_blank_lines_and_a_single_parse(spark):
    from tallyspark.sources.csv_upload import parse_lines, rejected_lines

    lines = [("f", 1, "header"), ("f", 2, "  \t "), ("f", 3, ""), ("f", 4, "1,2026-01-01,7,P,C,two,2.00,Peru"), ("f", 5, "1,2")]
    frame = spark.createDataFrame(lines, "file_name string, line_no int, line string").repartition(2)
    assert parse_lines(frame).count() == 2
    rejected = rejected_lines(frame)
    assert sorted(map(tuple, rejected.collect())) == [("f", 4, 8, ["quantity"]), ("f", 5, 2, ["order_date"])]
    plan = rejected._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") + plan.count("csvtostructs") == 1
