"""Fuzzy-match customer and seller city names to the cities in the geography dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    max_by,
    overlay,
    reverse,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ordermill.functions.numbers import zero_if_null
from ordermill.functions.places import (
    ADDRESS_COLS,
    normalise_city_name,
    normalise_address,
)
from ordermill.operators.joins import lookup_join, union_by_name
from ordermill.sources.scratch import materialize

# Shorter names are often one edit away from a different city, so a matching state is not enough
# evidence of a typo; the zip prefix must match the city.
MIN_DISTINCTIVE_NAME_LENGTH = 5
# The dimension has typos too. A similar name outranks an equal one at this many times its points.
TYPO_ODDS = 4


def match_city_spellings(
    customers: DataFrame, sellers: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return the best-matching city for each distinct normalised customer or seller address.

    A city is a candidate if its normalised name is identical, or is within one edit and the city
    shares the address's zip prefix or state. Candidates are ranked by point count in that prefix,
    then by matching state, then by weighted total point count. ``match_type`` is ``exact``,
    ``variant`` (accents, punctuation or an added district), ``typo`` or ``unmatched``.
    """
    addresses = materialize(
        union_by_name(
            [
                _count_addresses(customers, "customer"),
                _count_addresses(sellers, "seller"),
            ]
        ),
        "addresses",
    )
    locations = materialize(
        geography.select(
            "zip_prefix",
            "point_count",
            col("city").alias("matched_city"),
            col("state").alias("matched_state"),
            normalise_city_name("city").alias("matched_name"),
        ),
        "places",
    )
    prefix_keys = ["zip_prefix", "matched_name", "matched_state"]
    local_points = locations.groupBy(*prefix_keys).agg(
        F.sum("point_count").alias("local_points")
    )
    similar_names = _find_similar_names(
        addresses.select("name").distinct(), _build_city_lookup(locations)
    )
    candidates = lookup_join(
        lookup_join(addresses, similar_names, "name"), local_points, prefix_keys
    )

    same_name = col("name") == col("matched_name")
    same_state = col("state").eqNullSafe(col("matched_state"))
    ranking_key = struct(
        zero_if_null("local_points").alias("local_points"),
        same_state.alias("same_state"),
        (col("points") * when(same_name, TYPO_ODDS).otherwise(1)).alias("odds"),
        "matched_name",
        "matched_city",
        "matched_state",
    )
    is_distinctive = (
        greatest(length("name"), length("matched_name")) >= MIN_DISTINCTIVE_NAME_LENGTH
    )
    is_eligible = (
        same_name | (same_state & is_distinctive) | col("local_points").isNotNull()
    )
    best_matches = candidates.groupBy(*addresses.columns).agg(
        F.max(when(is_eligible, ranking_key)).alias("best")
    )
    match_type = (
        when(col("best.matched_city").isNull(), "unmatched")
        .when(col("best.matched_city") == col("city"), "exact")
        .when(col("best.matched_name") == col("name"), "variant")
        .otherwise("typo")
    )
    return best_matches.select(
        "party",
        *ADDRESS_COLS,
        "row_count",
        "best.matched_city",
        "best.matched_state",
        match_type.alias("match_type"),
    )


def _count_addresses(parties: DataFrame, party_type: str) -> DataFrame:
    return (
        parties.withColumns(normalise_address(party_type))
        .filter(col("city").isNotNull())
        .groupBy(lit(party_type).alias("party"), *ADDRESS_COLS)
        .agg(count("*").alias("row_count"))
        .withColumn("name", normalise_city_name("city"))
    )


def _build_city_lookup(locations: DataFrame) -> DataFrame:
    """Return the most frequent spelling and total point count per normalised name and state."""
    spellings = locations.groupBy("matched_name", "matched_state", "matched_city").agg(
        F.sum("point_count").alias("uses")
    )
    return spellings.groupBy("matched_name", "matched_state").agg(
        max_by("matched_city", struct("uses", "matched_city")).alias("matched_city"),
        F.sum("uses").alias("points"),
    )


def _find_similar_names(names: DataFrame, cities: DataFrame) -> DataFrame:
    """Pair each ``name`` with the cities within one edit, using symmetric delete matching.

    Two names that differ by one insertion, deletion, substitution or transposition become equal
    after deleting at most one character from each. Joining on these deletion variants avoids a
    cross join. The join also matches some names two edits apart, which are then filtered out.
    """
    name_variants = names.withColumn(
        "form", explode(_hash_deletion_variants(col("name")))
    )
    city_variants = cities.withColumn(
        "form", explode(_hash_deletion_variants(col("matched_name")))
    )
    candidates = name_variants.join(city_variants, "form").drop("form").distinct()
    return candidates.filter(_is_within_one_edit(col("name"), col("matched_name")))


def _is_within_one_edit(name: Column, other: Column) -> Column:
    def is_transposed_at(position: Column) -> Column:
        return overlay(name, reverse(substring(name, position, 2)), position) == other

    is_transposition = exists(sequence(lit(1), length(name) + 1), is_transposed_at)
    return (levenshtein(name, other, 1) >= 0) | is_transposition


def _hash_deletion_variants(name: Column) -> Column:
    """Hash the name and each of its single-character deletion variants."""

    def hash_without_char(position: Column) -> Column:
        return xxhash64(overlay(name, lit(""), position, 1))

    return transform(sequence(lit(1), length(name) + 1), hash_without_char)
