"""Column expressions of the sales job, all built-in Spark functions."""

from tallyspark.functions.sales import (
    date_parts,
    exact_mean,
    order_size,
    price_category,
    processed_at,
    tier,
    total_amount,
)

__all__ = [
    "date_parts",
    "exact_mean",
    "order_size",
    "price_category",
    "processed_at",
    "tier",
    "total_amount",
]
