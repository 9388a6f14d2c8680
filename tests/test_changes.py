"""Table differences and the country report kept by signed changes, against plain counts in Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from tallyspark.operators.quality import conflicting_order_ids, distinct_rows
from tallyspark.sources.folder import order_rows


def amount(row) -> Decimal | None:
    return None if row["quantity"] is None or row["price"] is None else row["quantity"] * row["price"]


def followed(orders: list, feed: list) -> set[tuple]:
    """Merge batch by batch into a list of rows and recount the report after each."""

    def figures(rows: list) -> dict:
        found: dict = {}
        for row in rows:
            n, total = found.get(row["country"], (0, Decimal(0)))
            found[row["country"]] = (n + (row["order_id"] is not None), total + (amount(row) or 0))
        return found

    def low(value) -> tuple:
        return (value is not None, value if value is not None else 0)

    rows, log, before = list(orders), set(), figures(orders)
    for batch in sorted({row["batch_id"] for row in feed}):
        best: dict = {}
        for row in (row for row in feed if row["batch_id"] == batch):
            key = (row["arrived_at"], low(amount(row)), low(row["country"]))
            if row["order_id"] is None:
                rows.append(row)
            elif row["order_id"] not in best or key > best[row["order_id"]][0]:
                best[row["order_id"]] = (key, row)
        rows = [row for row in rows if row["order_id"] not in best] + [row for _, row in best.values()]
        after = figures(rows)
        for country in {*before, *after}:
            (n, total), (m, old) = after.get(country, (0, Decimal(0))), before.get(country, (0, Decimal(0)))
            if (n, total) != (m, old):
                log.add((batch, country, n - m, total - old, n, total))
        before = after
    return log


def invented(n: int, batches: int) -> tuple[list, list]:
    source = random.Random(6)

    def sale() -> tuple:
        number = source.choice([None, *range(25)])
        price = source.choice([None, Decimal("0.00"), Decimal("10.50"), Decimal("9999999999.99")])
        return (number, None, 1, "p", "c", source.choice([None, -2, 0, 5]), price, source.choice([None, "", "Peru", "Perú"]))

    at = dt.datetime(2026, 1, 1)
    return [sale() for _ in range(n)], [(source.randrange(batches), at + dt.timedelta(hours=source.randrange(3)), *sale()) for _ in range(n)]


@pytest.mark.parametrize("count", [distinct_rows, conflicting_order_ids])
def test_whole_rows_are_shuffled_only_if_they_may_count(spark, small_dir, count):
    plan = count(order_rows(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert "words" in plan
