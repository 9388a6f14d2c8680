"""Streaks, active buyers, product sets, similar spellings, forecasts and reloads against plain versions in Python."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from tallyspark.operators import buyers, forecast, quality
from tallyspark.operators.enrich import enrich
from tallyspark.plans.table_jobs import period_reload_job
from tallyspark.schema import RAW_SALES_SCHEMA
from tallyspark.sources.folder import order_rows
from tallyspark.sources.tables import fresh_database, load_history, read_table, write_table
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_streaks(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same_rows(buyers.buying_streaks_job(spark, folder), folder, buyers.BUYING_STREAKS_SQL)


def test_buyers_are_estimated_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = defaultdict(set)
    for customer, day in order_rows(spark, folder).select("customer_id", "order_date").where("customer_id is not null and order_date is not null").distinct().collect():
        for grain, start in (
            ("month", day.replace(day=1)), ("quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)),
            ("year", day.replace(month=1, day=1)), ("all", None),
        ):
            exact[grain, start].add(customer)
    got = {(row.grain, row.period_start): row.buyers for row in buyers.distinct_buyers_job(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - len(found)) <= 0.05 * len(found) for key, found in exact.items())


def sales(rows: list[dict]) -> list[tuple]:
    return [tuple(row.get(field.name) for field in RAW_SALES_SCHEMA.fields) for row in rows]


@pytest.mark.parametrize("share", [Fraction(1, 20), Fraction(1, 9), Fraction(1, 10_000)])
def test_product_sets(spark, share):
    source = random.Random(3)
    rows = []
    for _ in range(260):
        day = source.choice([None, dt.date(2024, 1, 5), dt.date(2024, 1, 30), dt.date(2024, 2, 1)])
        product = source.choice([None, "", "a", "a", "b", "b", "c", "é", "B"])
        rows.append({"customer_id": source.choice([None, 1000, *range(25)]), "order_date": day, "product_name": product})
    baskets, alone = defaultdict(set), []
    for row in rows:
        if row["product_name"] is not None:
            if row["customer_id"] in (None, 1000) or row["order_date"] is None:
                alone.append({row["product_name"]})
            else:
                baskets[row["customer_id"], row["order_date"].month].add(row["product_name"])
    every = [*baskets.values(), *alone]
    counts = Counter(chosen for basket in every for n in range(1, len(basket) + 1) for chosen in itertools.combinations(sorted(basket), n))
    expected = {(chosen, n, n / len(every)) for chosen, n in counts.items() if n >= share * len(every)}
    got = buyers.frequent_product_sets(spark.createDataFrame(sales(rows), RAW_SALES_SCHEMA), share).collect()
    assert len(got) == len(expected) and {(tuple(row.products), row.baskets, row.share) for row in got} == expected


def test_larger_sets_come_size_by_size(spark):
    baskets = [(["a", "b", "c"],), (["a", "b", "c", "d"],), (["a", "d"],)]
    rows = spark.createDataFrame(baskets, "items array<string>")
    sizes = [{("".join([*row.others, row.last]), row.baskets) for row in sets.collect()} for sets in buyers.larger_sets(rows, 2)]
    assert sizes == [{("ab", 2), ("ac", 2), ("bc", 2), ("ad", 2)}, {("abc", 2)}]


def test_no_baskets(spark):
    assert buyers.frequent_product_sets(spark.createDataFrame([], RAW_SALES_SCHEMA)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_similar_spellings(spark):
    source = random.Random(9)
    names = ["", "a", "b", "Perú", "PERU", "peru ", "Pe  ru", "brasil", "Brazil", "abba", "baba", "x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1500, "🙂", None]
    names += ["".join(source.choices("abé ", k=source.randint(1, 6))) for _ in range(150)]
    rows = [{"product_name": name, "country": name if i % 3 else None} for i, name in enumerate(names * 2)]
    expected = set()
    for column in ("product_name", "country"):
        counts = Counter(quality.shared_spelling(row[column]) for row in rows if row[column] is not None)
        expected |= {(column, a, b, counts[a], counts[b]) for a, b in itertools.combinations(sorted(counts), 2) if one_edit(a, b)}
    got = quality.similar_spellings(spark.createDataFrame(sales(rows), RAW_SALES_SCHEMA)).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_forecast(spark):
    source = random.Random(1)
    first, last, tested = dt.date(2024, 1, 1), dt.date(2024, 4, 9), 31
    rows = [
        {"order_date": first + dt.timedelta(source.randint(-3, 105)), "category": source.choice([None, "", "toys"]),
         "quantity": source.choice([None, -1, 0, 3]), "price": Decimal(source.randint(0, 900)) / 100}
        for _ in range(400)
    ] + [{"order_date": last, "category": "new", "quantity": 2, "price": None}]
    expected = {}
    for category in {row["category"] for row in rows}:
        daily = defaultdict(float)
        for row in rows:
            if row["category"] == category and row["quantity"] is not None and row["price"] is not None:
                daily[row["order_date"]] += float(row["quantity"] * row["price"])
        series = [daily[first + dt.timedelta(i)] for i in range((last - first).days + 1)]
        levels = [series[0]]
        for value in series[1:]:
            levels.append(0.2 * value + 0.8 * levels[-1])
        before = levels[-tested - 1]
        held = series[-tested:]
        expected[category] = (levels[-1], before, sum(held) / tested, sum(abs(x - before) for x in held) / tested)
    got = {row[0]: tuple(row)[1:] for row in forecast.daily_forecast(spark.createDataFrame(sales(rows), RAW_SALES_SCHEMA), first, last, tested, 0.2).collect()}
    assert got.keys() == expected.keys()
    assert all(value == pytest.approx(expected[category], abs=1e-9) for category, value in got.items())


def test_outliers_and_the_rest_make_the_whole_table(spark, small_dir):
    orders = order_rows(spark, small_dir)
    outliers = quality.price_outliers(orders)
    both = quality.without_price_outliers(orders).unionByName(outliers.drop("usual_price"))
    assert outliers.count() > 0 and both.exceptAll(orders).count() == 0 == orders.exceptAll(both).count()


def test_streaks_need_more_tasks_for_more_rows(spark, monkeypatch):
    rows = sales([{"customer_id": i % 9, "order_date": dt.date(2024, 1, 1 + i % 5), "quantity": 1, "price": Decimal(2)} for i in range(90)])
    orders = spark.createDataFrame(rows, RAW_SALES_SCHEMA)
    monkeypatch.setattr(buyers, "ROWS_A_TASK", 10)
    streaks = buyers.buying_streaks(orders)
    assert sorted((r.customer_id, r.days, r.total_sales) for r in streaks.collect()) == [(i, 5, Decimal(20)) for i in range(9)]
    assert streaks.rdd.getNumPartitions() == 10
