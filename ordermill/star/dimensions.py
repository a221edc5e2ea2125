"""Date and geography dimensions, and the geography key lookup for addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, day, dayname, month, quarter, year

from ordermill.functions.orders import purchase_day
from ordermill.functions.places import ADDRESS_COLS, geokey, normalise_address
from ordermill.operators.joins import lookup_join


def dim_dates(orders: DataFrame) -> DataFrame:
    """Build calendar attributes per purchase date; undated orders produce one all-null row."""
    days = orders.select(purchase_day().alias("date")).distinct()
    return days.withColumns(
        {
            "year": year("date"),
            "quarter": quarter("date"),
            "month": month("date"),
            "day": day("date"),
            "dow": dayname("date"),
        }
    )


def dim_geography(geolocation: DataFrame) -> DataFrame:
    """Build one row per complete, normalised address, with its ``geokey`` and point count."""
    return (
        geolocation.withColumns(normalise_address("geolocation"))
        .dropna(subset=ADDRESS_COLS)
        .groupBy(*ADDRESS_COLS)
        .agg(count("*").alias("point_count"))
        .select(geokey().alias("geokey"), *ADDRESS_COLS, "point_count")
    )


def with_geokey(df: DataFrame, prefix: str, geography: DataFrame) -> DataFrame:
    """Left join ``customer`` or ``seller`` rows to the geography dimension to add ``geokey``."""
    normalised = df.withColumns(normalise_address(prefix))
    return lookup_join(
        normalised, geography.select("geokey", *ADDRESS_COLS), ADDRESS_COLS
    ).select(*df.columns, col("geokey").isNotNull().alias("geo_matched"), "geokey")
