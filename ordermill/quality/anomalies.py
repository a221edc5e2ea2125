"""Anomaly detection for otherwise valid data: unusual daily volumes and price outliers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    weekday,
    when,
)

from ordermill.functions.numbers import divide_or_null
from ordermill.functions.times import utc_day
from ordermill.operators.days import fill_series_gaps
from ordermill.operators.joins import lookup_join, union_by_name
from ordermill.operators.percentiles import compute_exact_percentiles
from ordermill.operators.skew import has_hot_key
from ordermill.sources.scratch import materialize

# Event time column used for each table's daily row counts.
EVENT_TIME_COLUMNS = {
    "orders": "order_purchase_timestamp",
    "order_items": "shipping_limit_date",
    "order_reviews": "review_creation_date",
}

_BASELINE_WEEKS = 5
# A count's standard deviation is roughly its square root (Poisson), so deviations within this many
# sigmas of the baseline are treated as noise.
_NOISE_SIGMAS = 4


def daily_volumes(
    tables: Mapping[str, DataFrame], factor: float = 1.5, through_day: str | None = None
) -> DataFrame:
    """Return daily row counts per table, with a ``verdict`` that flags missing or duplicate loads.

    The baseline, ``usual_rows``, is the median for the same weekday over the previous five weeks.
    A day below the baseline divided by ``factor`` is a ``drop``, or a ``gap`` if it is empty. A day
    above ``factor`` times the baseline is a ``spike``. The first five weeks are ``unrated``.

    Each series extends at least to ``through_day`` (default: the last purchase date), so missing
    recent loads are also detected.
    """
    daily_counts = union_by_name(
        df.groupBy(
            lit(name).alias("table_name"),
            utc_day(EVENT_TIME_COLUMNS[name]).alias("date_key"),
        )
        .agg(count("*").alias("row_count"))
        .dropna()
        for name, df in tables.items()
    )
    daily_counts = materialize(daily_counts, "daily-counts")
    if through_day is None:
        last_purchase = F.max(when(col("table_name") == "orders", col("date_key")))
        through_day = daily_counts.select(last_purchase.cast("string")).first()[0]
    last_day = greatest("date_key", lit(through_day).cast("date"))
    daily_counts = daily_counts.withColumn("last_day", last_day)
    weekday_window = Window.partitionBy("table_name", weekday("date_key")).orderBy(
        "date_key"
    )
    prior_counts = collect_list("row_count").over(
        weekday_window.rowsBetween(-_BASELINE_WEEKS, -1)
    )
    median = when(
        size(prior_counts) == _BASELINE_WEEKS,
        sort_array(prior_counts)[_BASELINE_WEEKS // 2],
    )

    actual = col("row_count")
    baseline = col("usual_rows")
    verdict = (
        when(baseline.isNull(), "unrated")
        .when(F.abs(actual - baseline) <= _NOISE_SIGMAS * sqrt(baseline + 1), "usual")
        .when(actual == 0, "gap")
        .when(actual * factor < baseline, "drop")
        .when(actual > baseline * factor, "spike")
        .otherwise("usual")
    )
    series = fill_series_gaps(daily_counts, "date_key", ["table_name"], last="last_day")
    return series.withColumn("usual_rows", median).withColumn("verdict", verdict)


def price_outliers(items: DataFrame, factor: int = 10, min_sales: int = 3) -> DataFrame:
    """Return items priced at least ``factor`` times above or below their product's median price.

    Most are misplaced decimal points, and a few of them can exceed a day's real GMV. Only positive
    prices and products sold at least ``min_sales`` times are considered.
    """
    priced_df = items.filter(col("product_id").isNotNull() & (col("price") > 0))
    cents_df = priced_df.withColumn("cents", (col("price") * 100).cast("bigint"))
    is_skewed = has_hot_key(priced_df, "product_id")
    medians = compute_exact_percentiles(
        cents_df, ["product_id"], "cents", {"median": 0.5}, is_skewed
    )
    cents, median = col("cents"), col("median")
    return (
        lookup_join(
            cents_df,
            medians.filter(col("value_count") >= min_sales),
            "product_id",
            "inner",
        )
        .filter((cents >= median * factor) | (cents.cast("double") * factor <= median))
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            (median / 100).alias("median_price"),
            divide_or_null(cents, median).alias("price_ratio"),
        )
    )
