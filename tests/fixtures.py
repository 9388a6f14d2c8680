"""Small sales tables built by the tests.

The rows are made up for the tests: a ten-row sample whose totals are easy to
check by hand and that sits on and just below every tier threshold, and a
table of edge cases (repeated and null order ids, null measures and keys, a
return, a zero, a Sunday, a Saturday and a leap day).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallyspark.schema import RAW_SALES_SCHEMA


def _d(s: str | None):
    return None if s is None else dt.date.fromisoformat(s)


def _p(s: str | None):
    return None if s is None else Decimal(s)


SAMPLE_ROWS = [
    (1, _d("2024-01-15"), 101, "Workstation", "Electronics", 1, _p("1100.00"), "Chile"),
    (2, _d("2024-01-15"), 102, "Cable", "Electronics", 12, _p("7.49"), "Peru"),
    (3, _d("2024-01-16"), 103, "Tablet", "Electronics", 1, _p("500.00"), "Spain"),
    (4, _d("2024-01-16"), 101, "Shelf", "Furniture", 2, _p("100.00"), "Chile"),
    (5, _d("2024-01-17"), 104, "Webcam", "Electronics", 5, _p("45.00"), "Peru"),
    (6, _d("2024-01-17"), 105, "Binder", "Office", 10, _p("3.50"), "Spain"),
    (7, _d("2024-01-18"), 106, "Router", "Electronics", 4, _p("99.99"), "Chile"),
    (8, _d("2024-01-18"), 102, "Table", "Furniture", 1, _p("499.99"), "Peru"),
    (9, _d("2024-01-19"), 107, "Stapler", "Office", 9, _p("6.45"), "Spain"),
    (10, _d("2024-01-19"), 108, "Speaker", "Electronics", 2, _p("273.50"), "Spain"),
]

EDGE_ROWS = [
    (1, _d("2024-01-14"), 1, "A", "X", 10, _p("10.00"), "Chile"),
    (1, _d("2024-01-20"), 1, "B", "X", 5, _p("20.00"), "Chile"),
    (None, _d("2024-02-29"), 2, "C", "X", 1, _p("700.00"), "Chile"),
    (2, _d("2023-12-31"), 3, "D", "Y", None, _p("600.00"), "Peru"),
    (3, None, 4, "E", "Y", 7, None, "Peru"),
    (4, _d("2024-01-01"), 5, "F", None, -2, _p("50.00"), None),
    (5, _d("2024-01-01"), None, None, "Z", 0, _p("0.00"), "Spain"),
]


def sample(spark):
    return spark.createDataFrame(SAMPLE_ROWS, RAW_SALES_SCHEMA)


def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW_SALES_SCHEMA)


def empty(spark):
    return spark.createDataFrame([], RAW_SALES_SCHEMA)
