"""Forecast daily sales per category by exponential smoothing, and measure the error on days held out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.sales import total_amount
from tallyspark.operators.quality import without_price_outliers
from tallyspark.sources.folder import order_rows

FIRST_DAY, LAST_DAY = dt.date(2019, 1, 1), dt.date(2025, 12, 31)


def smoothed_level(day: Column, sales: Column, days: int, weight: float) -> Column:
    """The level after ``days`` days, ``day`` counting from 0, as a sum over the days with sales.

    The level starts as the first day's sales and then moves by ``weight`` towards each day's.  Written out, a day counts
    less by a constant factor for every day since, so days without sales need no rows.
    """
    since = F.lit(days - 1) - day
    share = F.pow(F.lit(1 - weight), since) * F.when(day == 0, 1.0).otherwise(weight)
    return F.coalesce(F.sum(F.when(day < days, share * sales)), F.lit(0.0))


def daily_forecast(
    orders: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY, test_days: int = 31, weight: float = 0.1
) -> DataFrame:
    """Per category, the daily sales expected after ``last_day``, and how well the same method foresaw the last ``test_days`` days.

    ``orders`` should be free of price outliers.  They are summed per category and day first; a
    category then has one small row per day.  ``test_error`` is the mean absolute error per day.
    """
    days = (last_day - first_day).days + 1
    dated = orders.where(F.col("order_date").between(first_day, last_day))
    daily = dated.groupBy("category", F.date_diff("order_date", F.lit(first_day)).alias("day")).agg(
        F.coalesce(F.sum(total_amount()).cast("double"), F.lit(0.0)).alias("sales")
    )
    day, sales, known = F.col("day"), F.col("sales"), days - test_days
    levels = daily.groupBy("category").agg(
        smoothed_level(day, sales, days, weight).alias("daily_forecast"), smoothed_level(day, sales, known, weight).alias("test_forecast"),
        F.collect_list(F.when(day >= known, sales)).alias("tested"),
    )
    misses = F.aggregate("tested", F.lit(0.0), lambda total, x: total + F.abs(x - F.col("test_forecast")))
    empty_days = (test_days - F.size("tested")) * F.abs("test_forecast")
    return levels.select(
        "category", "daily_forecast", "test_forecast",
        (F.aggregate("tested", F.lit(0.0), lambda total, x: total + x) / test_days).alias("test_sales"),
        ((misses + empty_days) / test_days).alias("test_error"),
    )


def daily_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expected daily sales per category of the raw table, price outliers left out."""
    return daily_forecast(without_price_outliers(order_rows(spark, folder)))
