"""Geocoding for zip prefixes, customers and sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ordermill.functions.places import (
    ADDRESS_COLS,
    is_latitude,
    is_longitude,
    normalise_address,
)
from ordermill.operators.joins import lookup_join
from ordermill.operators.percentiles import compute_exact_percentiles
from ordermill.operators.skew import has_hot_key


def _filter_valid_points(geolocation: DataFrame) -> DataFrame:
    points = geolocation.withColumns(normalise_address("geolocation")).select(
        *ADDRESS_COLS,
        col("geolocation_lat").alias("lat"),
        col("geolocation_lng").alias("lng"),
    )
    has_valid_coordinates = is_latitude(col("lat")) & is_longitude(col("lng"))
    return points.filter(col("zip_prefix").isNotNull() & has_valid_coordinates)


def compute_zip_centres(geolocation: DataFrame) -> DataFrame:
    """Count valid points per zip prefix and take their exact median, which is robust to outliers."""
    points = _filter_valid_points(geolocation)
    skewed = has_hot_key(points, "zip_prefix")
    coordinates = points.unpivot("zip_prefix", ["lat", "lng"], "axis", "degrees")
    medians = compute_exact_percentiles(
        coordinates, ["zip_prefix", "axis"], "degrees", {"median": 0.5}, skewed
    )

    def get_axis_median(axis: str) -> Column:
        return F.max(when(col("axis") == axis, col("median"))).alias(axis)

    point_count = F.max("value_count").alias("point_count")
    return medians.groupBy("zip_prefix").agg(
        point_count, get_axis_median("lat"), get_axis_median("lng")
    )


def build_zip_locations(geolocation: DataFrame) -> DataFrame:
    """Build a lookup with one row per zip prefix: its centre and most frequent city and state."""
    most_frequent = F.min(struct((-col("count")).alias("rarity"), "city", "state"))
    zip_cities = (
        _filter_valid_points(geolocation)
        .dropna(subset=ADDRESS_COLS)
        .groupBy(*ADDRESS_COLS)
        .count()
        .groupBy("zip_prefix")
        .agg(most_frequent.alias("place"))
        .select("zip_prefix", "place.city", "place.state")
    )
    return compute_zip_centres(geolocation).join(zip_cities, "zip_prefix", "left")


def geocode_parties(
    parties: DataFrame, party_type: str, centres: DataFrame
) -> DataFrame:
    """Geocode each ``customer`` or ``seller`` by its minimum zip prefix, dropping unmatched rows."""
    key = f"{party_type}_id"
    prefix = normalise_address(party_type)["zip_prefix"]
    prefixes = parties.groupBy(key).agg(F.min(prefix).alias("zip_prefix"))
    return lookup_join(prefixes, centres, "zip_prefix", "inner").select(
        key,
        col("lat").alias(f"{party_type}_lat"),
        col("lng").alias(f"{party_type}_lng"),
    )
