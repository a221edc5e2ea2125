"""Forecast daily units per product category as a recent level times weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    get,
    lit,
    median,
    sequence,
    when,
)

from ordermill.functions.numbers import zero_if_null, divide_or_null
from ordermill.functions.orders import purchase_day
from ordermill.operators.days import checked_day
from ordermill.operators.joins import lookup_join
from ordermill.operators.rollups import get_dated_orders, with_category

DAYS_PER_WEEK = 7


def compute_daily_category_units(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the ``units`` sold per ``category`` and purchase date."""
    order_dates = get_dated_orders(orders).select(
        "order_id", purchase_day().alias("date_key")
    )
    sales = with_category(
        lookup_join(items, order_dates, "order_id", "inner"), products
    )
    return sales.groupBy("category", "date_key").agg(count("*").alias("units"))


def forecast_units(
    daily_units: DataFrame,
    start_date: str,
    days: int = 28,
    lookback_days: int = 8 * DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast each known category for ``days`` days from ``start_date``, alongside actual sales.

    Weekly seasonality is pooled across categories, since small ones have too few sales to estimate
    it. A category's level is the median of its recent deseasonalised daily units, so a promotion
    or a bulk order does not inflate the forecast for the following weeks.
    """
    start = lit(checked_day(start_date)).cast("date")
    is_past = col("date_key") < start
    history = daily_units.filter(is_past)

    by_weekday = history.groupBy(F.weekday("date_key").alias("weekday")).agg(
        F.sum("units").alias("units"), F.max(datediff(start, "date_key")).alias("age")
    )
    seasonality, history_days = [0] * DAYS_PER_WEEK, 0
    for weekday, units, age in by_weekday.collect():
        seasonality[weekday] = units
        history_days = max(history_days, age)
    seasonal_weight = get(lit(seasonality), F.weekday("date_key"))

    date_range = sequence(start - min(lookback_days, history_days), start + (days - 1))
    series = (
        history.select("category")
        .distinct()
        .withColumn("date_key", explode(date_range))
        .join(daily_units, ["category", "date_key"], "left")
        .withColumn("actual_items", zero_if_null("units"))
    )
    deseasonalised_median = median(
        when(is_past, divide_or_null("actual_items", seasonal_weight))
    )
    level = zero_if_null(deseasonalised_median.over(Window.partitionBy("category")))
    forecast = series.withColumn("forecast_items", level * seasonal_weight)
    return forecast.filter(~is_past).drop("units")
