"""Row-level column expressions for orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit

from ordermill.functions.times import period_start, utc_day

PURCHASED_AT_COL = "order_purchase_timestamp"
APPROVED_AT_COL = "order_approved_at"
DISPATCHED_AT_COL = "order_delivered_carrier_date"
DELIVERED_AT_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

# Booked orders count as revenue; abandoned orders will never be delivered.
BOOKED_STATUSES = ("delivered", "shipped", "invoiced", "processing", "approved")
ABANDONED_STATUSES = ("canceled", "unavailable")
ORDER_STATUSES = ("created", *BOOKED_STATUSES, *ABANDONED_STATUSES)


def purchase_day() -> Column:
    """Return the order's purchase date in UTC."""
    return utc_day(PURCHASED_AT_COL)


def purchase_month() -> Column:
    """Return the purchase date truncated to the first day of the month."""
    return period_start(purchase_day(), "month")


def delivery_day() -> Column:
    """Return the UTC date on which the order was delivered to the customer."""
    return utc_day(DELIVERED_AT_COL)


def is_booked(statuses: Sequence[str] = BOOKED_STATUSES) -> Column:
    """Check whether the order status exactly matches one that counts as revenue."""
    return col("order_status").isin(*statuses)


def is_on_time() -> Column:
    """Check whether delivery was at or before the estimated timestamp; false if either is null.

    Estimates are stored as midnight, so an evening delivery on the estimated date fails this check
    even though it is 0 days late.
    """
    return coalesce(col(DELIVERED_AT_COL) <= col(ESTIMATED_DELIVERY_COL), lit(False))


def days_past_estimate() -> Column:
    """Return delivery date minus estimated date: negative if early, null if either is null."""
    return datediff(delivery_day(), utc_day(ESTIMATED_DELIVERY_COL))


def is_on_time_by_day() -> Column:
    """Check whether delivery was on or before the estimated date; false if either is null."""
    return coalesce(days_past_estimate() <= 0, lit(False))


def days_late() -> Column:
    """Return the delivery delay in whole days; 0 if the order was early or either date is null."""
    return greatest(days_past_estimate(), lit(0))
