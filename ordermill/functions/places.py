"""Column expressions for address normalisation, coordinate validation and distance calculation."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    col,
    cos,
    lit,
    lower,
    md5,
    nullif,
    radians,
    regexp_replace,
    sin,
    sqrt,
    to_json,
    translate,
    trim,
    upper,
)

ADDRESS_COLS = ("zip_prefix", "city", "state")
EARTH_RADIUS_KM = 6371.0

# Map accented Latin letters to their base letters using Unicode NFD decomposition.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def null_if_empty(column: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(column, lit(""))


def normalise_address(col_prefix: str) -> dict[str, Column]:
    """Normalise the address columns prefixed with ``customer``, ``seller`` or ``geolocation``.

    Trim spaces, lower-case the city, upper-case the state and convert empty strings to null.
    Accents and leading zeros are preserved.
    """
    return {
        "zip_prefix": null_if_empty(trim(f"{col_prefix}_zip_code_prefix")),
        "city": lower(null_if_empty(trim(f"{col_prefix}_city"))),
        "state": upper(null_if_empty(trim(f"{col_prefix}_state"))),
    }


def normalise_city_name(city: Column | str) -> Column:
    """Strip accents, punctuation, whitespace and any district or state suffix from a city name."""
    base_name = regexp_replace(city, r"(?s)(?<=\S)\s*(?:[,/(]|\s-\s).*", "")
    unaccented = translate(
        base_name, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return null_if_empty(regexp_replace(unaccented, r"[^\p{L}\p{N}]", ""))


def geokey() -> Column:
    """Return a deterministic surrogate key derived only from the normalised address.

    The address columns are hashed as a JSON array to avoid delimiter collisions.
    """
    return md5(to_json(array(*ADDRESS_COLS)))


def is_latitude(degrees: Column) -> Column:
    """Check whether a value is a valid latitude. NaN is invalid."""
    return degrees.between(-90, 90)


def is_longitude(degrees: Column) -> Column:
    """Check whether a value is a valid longitude. NaN is invalid."""
    return degrees.between(-180, 180)


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km between two points given in degrees.

    The result is null if any coordinate is null.
    """

    def haversine(start_col: str, end_col: str) -> Column:
        return F.pow(sin(radians(col(end_col) - col(start_col)) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_central_angle = haversine(lat_a, lat_b) + cos_lat_product * haversine(
        lng_a, lng_b
    )
    return (
        2
        * EARTH_RADIUS_KM
        * atan2(sqrt(hav_central_angle), sqrt(F.abs(1 - hav_central_angle)))
    )
