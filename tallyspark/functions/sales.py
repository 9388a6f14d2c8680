"""Column expressions of the sales job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and let Catalyst fold, prune and push down around them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.config import DEFAULT_TIERS, TierConfig


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_amount(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Line amount: quantity times unit price, exact and unrounded.

    ``int * decimal(12,2)`` is ``decimal(23,2)``, wide enough for the largest
    inputs; a null quantity or price gives a null amount.
    """
    return _col(quantity) * _col(price)


def date_parts(date: str | Column = "order_date") -> dict[str, Column]:
    """Calendar parts of a date: ``year``, ``month`` (1-12) and ``day_of_week``
    (1 = Sunday to 7 = Saturday, as ``dayofweek``; not ``weekday``)."""
    d = _col(date)
    return {"year": F.year(d), "month": F.month(d), "day_of_week": F.dayofweek(d)}


def tier(value: str | Column, ladder: Sequence[tuple[object, str]], default: str) -> Column:
    """Label of the first ``(threshold, label)`` step with ``value >= threshold``.

    Steps are tried from the highest threshold down; a null value matches no
    step and takes ``default``, so the result is never null.
    """
    v = _col(value)
    expr = None
    for threshold, label in sorted(ladder, key=lambda step: step[0], reverse=True):
        cond = v >= F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def order_size(
    quantity: str | Column = "quantity",
    config: TierConfig = DEFAULT_TIERS,
    *,
    medium: int | float | None = None,
    large: int | float | None = None,
) -> Column:
    """``Large`` at ``quantity >= large``, ``Medium`` at ``>= medium``, else ``Small``.

    ``medium`` and ``large`` override the thresholds of ``config``.
    """
    large_label, medium_label, small_label = config.size_labels
    steps = [
        (config.large if large is None else large, large_label),
        (config.medium if medium is None else medium, medium_label),
    ]
    return tier(quantity, steps, small_label)


def price_category(
    price: str | Column = "price",
    config: TierConfig = DEFAULT_TIERS,
    *,
    standard: int | float | None = None,
    premium: int | float | None = None,
) -> Column:
    """``Premium`` at unit ``price >= premium``, ``Standard`` at ``>= standard``, else ``Budget``.

    ``standard`` and ``premium`` override the thresholds of ``config``.
    """
    premium_label, standard_label, budget_label = config.price_labels
    steps = [
        (config.premium if premium is None else premium, premium_label),
        (config.standard if standard is None else standard, standard_label),
    ]
    return tier(price, steps, budget_label)


def processed_at(at: _dt.datetime | None = None) -> Column:
    """Processing stamp: ``at`` when given, else the query's current timestamp.

    ``current_timestamp`` is evaluated once per query, so every row written by
    one run carries the same instant.
    """
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def exact_mean(value: str | Column) -> Column:
    """Mean of the non-null values as a double: the exact sum divided by the count.

    Spark's decimal ``avg`` keeps only six fraction digits; summing exactly
    first and dividing once gives the plain double quotient.  Null if no value.
    """
    v = _col(value)
    return F.try_divide(F.sum(v).cast("double"), F.count(v))
