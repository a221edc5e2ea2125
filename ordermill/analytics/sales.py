"""Sales by time, location, category and payment type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    first,
    lag,
    lit,
    row_number,
)

from ordermill.functions.numbers import to_money, sum_money_or_zero, divide_or_null
from ordermill.functions.orders import purchase_day, purchase_month
from ordermill.functions.times import period_start
from ordermill.operators.days import fill_series_gaps
from ordermill.operators.joins import lookup_join
from ordermill.operators.rollups import get_dated_orders, with_category, with_label

# Exactly 52 weeks, so that a day is compared with the same weekday.
YEAR_AGO_DAYS = 364


def _group_with_subtotal(
    df: DataFrame, keys: list[str], rollup_col: str
) -> GroupedData:
    """Group by ``keys`` and ``rollup_col``, adding subtotal rows where ``rollup_col`` is null."""
    return df.groupingSets([[*keys, rollup_col], keys], *keys, rollup_col)


def _get_order_months(orders: DataFrame) -> DataFrame:
    return get_dated_orders(orders).select("order_id", purchase_month().alias("month"))


def build_sales_cube(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by quarter, customer state and category, with all subtotals.

    A rolled-up dimension is null and adds 4, 2 or 1 to ``grouping_level``. A plain cube with two
    distinct counts would expand each item into 24 rows. Since an order has one quarter and a
    customer has one state, rolling up one dimension at a time makes both counts additive.
    """
    sum_exprs = [F.sum("items").alias("items"), sum_money_or_zero("gmv").alias("gmv")]
    item_sales = with_category(items, products).withColumns(
        {"items": lit(1), "gmv": col("price")}
    )
    quarter = period_start(purchase_day(), "quarter").alias("quarter")
    dated_orders = get_dated_orders(orders).select("order_id", "customer_id", quarter)
    orders_with_state = with_label(
        dated_orders, customers, "customer_id", "customer_state"
    )

    per_order = _group_with_subtotal(item_sales, ["order_id"], "category").agg(
        *sum_exprs
    )
    per_customer = _group_with_subtotal(
        per_order.join(orders_with_state, "order_id"),
        ["customer_id", "customer_state", "category"],
        "quarter",
    ).agg(count("*").alias("orders"), *sum_exprs)
    cube = _group_with_subtotal(
        per_customer, ["quarter", "category"], "customer_state"
    ).agg(
        F.sum("orders").alias("orders"),
        count("customer_id").alias("customers"),
        *sum_exprs,
    )

    dimension_bits = {"quarter": 4, "customer_state": 2, "category": 1}
    level = sum(
        col(name).isNull().cast("int") * bit for name, bit in dimension_bits.items()
    )
    measures = ("orders", "customers", "items", "gmv")
    return cube.select(level.alias("grouping_level"), *dimension_bits, *measures)


def compute_rolling_sales_trend(daily_sales: DataFrame) -> DataFrame:
    """Return gap-filled daily sales with rolling totals and GMV for the same weekday a year ago."""
    # The input has one row per day, so unpartitioned windows are safe.
    day_window = Window.orderBy("date_key")
    month_window = day_window.partitionBy(period_start(col("date_key"), "month"))

    def rolling_sum(measure: str, days: int) -> Column:
        return F.sum(measure).over(day_window.rowsBetween(1 - days, Window.currentRow))

    series = fill_series_gaps(
        daily_sales.select("date_key", "orders", "gmv"), "date_key"
    )
    return series.withColumns(
        {
            "orders_7d": rolling_sum("orders", 7),
            "gmv_7d": to_money(rolling_sum("gmv", 7)),
            "gmv_28d": to_money(rolling_sum("gmv", 28)),
            "aov_7d": divide_or_null(rolling_sum("gmv", 7), rolling_sum("orders", 7)),
            "gmv_month_to_date": to_money(F.sum("gmv").over(month_window)),
            "gmv_year_ago": lag("gmv", YEAR_AGO_DAYS).over(day_window),
        }
    )


def get_top_products_by_category(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by GMV per month and category, with their GMV share.

    The category subtotal is ranked in the same window, ahead of its products. Spark also applies
    the rank limit before the shuffle, so no task sorts a whole category.
    """
    product_items = items.filter(col("product_id").isNotNull())
    monthly_sales = (
        lookup_join(product_items, _get_order_months(orders), "order_id", "inner")
        .groupBy("month", "product_id")
        .agg(count("*").alias("items"), sum_money_or_zero("price").alias("gmv"))
    )
    with_totals = _group_with_subtotal(
        with_category(monthly_sales, products), ["month", "category"], "product_id"
    ).agg(F.sum("items").alias("items"), sum_money_or_zero("gmv").alias("gmv"))

    is_product = col("product_id").isNotNull()
    rank_window = Window.partitionBy("month", "category").orderBy(
        is_product, desc("gmv"), "product_id"
    )
    return (
        with_totals.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n + 1)
        .select(
            "month",
            "category",
            (col("position") - 1).alias("sales_rank"),
            "product_id",
            "items",
            "gmv",
            divide_or_null("gmv", first("gmv").over(rank_window)).alias("gmv_share"),
        )
        .filter(is_product)
    )


def compute_payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments by purchase month and payment type, with each type's monthly share."""
    month_total = F.sum("paid").over(Window.partitionBy("month"))
    return (
        lookup_join(payments, _get_order_months(orders), "order_id", "inner")
        .groupBy("month", "payment_type")
        .agg(
            count("*").alias("payments"),
            count_distinct("order_id").alias("orders"),
            sum_money_or_zero("payment_value").alias("paid"),
            avg("payment_installments").alias("avg_installments"),
        )
        .select(
            "month",
            "payment_type",
            "payments",
            "orders",
            "paid",
            divide_or_null("paid", month_total).alias("paid_share"),
            "avg_installments",
        )
    )
