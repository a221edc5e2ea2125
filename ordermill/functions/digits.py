"""Exact means of decimal numbers of any length, which no numeric type could hold.

A number is cut into groups of nine digits, each with its ``place``: 0 for the group before the
point, -1 for the one after it. Groups are summed place by place, and carried only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    concat,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    rpad,
    sequence,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    when,
    zip_with,
)

_DIGITS_PER_GROUP = 9
_BASE = 10**_DIGITS_PER_GROUP
_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def split_digit_groups(number: Column) -> Column:
    """The ``place`` and signed ``value`` of a number's groups, always with places 0 and -1."""
    whole = regexp_extract(number, r"^[+-]?0*([0-9]*)", 1)
    fraction = regexp_extract(number, r"\.([0-9]*)", 1)
    before, after = (
        (length(part) / _DIGITS_PER_GROUP).cast("int") + 1 for part in (whole, fraction)
    )
    padded = concat(
        lpad(whole, before * _DIGITS_PER_GROUP, "0"),
        rpad(fraction, after * _DIGITS_PER_GROUP, "0"),
    )
    sign = when(number.startswith("-"), -1).otherwise(1)
    places = sequence(before - 1, -after)
    texts = regexp_extract_all(padded, lit(f".{{{_DIGITS_PER_GROUP}}}"), 0)
    any_length = zip_with(
        places, texts, lambda at, text: _make_digit_group(at, sign * text.cast("int"))
    )
    one_digit = array(
        _make_digit_group(lit(0), number.try_cast("int")),
        _make_digit_group(lit(-1), lit(0)),
    )
    return when(length(number) == 1, one_digit).otherwise(any_length)


def _make_digit_group(place: Column, value: Column) -> Column:
    return struct(place.alias("place"), value.alias("value"))


def sum_digit_groups(value: Column) -> Column:
    """Aggregate: the sum of the groups at one place."""
    return F.sum(value.cast("decimal(18,0)"))


def average_digit_groups(sums: Column, count: Column, places: int) -> Column:
    """The mean, rounded once and half away from zero, from the summed ``value`` of each ``place``.

    It is null without numbers, and if it is too large for ``decimal(18, places)``.
    """
    low = sort_array(F.filter(sums, lambda it: it.place < -1))
    high = sort_array(F.filter(sums, lambda it: it.place >= -1), asc=False)
    zero = lit(0).cast(_WIDE_DECIMAL_TYPE)

    def carry(halves: Column, it: Column) -> Column:
        """Twice what is carried up, plus 1 if anything is left behind."""
        total = halves + 2 * it.value
        rest = pmod(total, 2 * _BASE)
        return ((total - rest) / _BASE + (rest != 0).cast("int")).cast(
            _WIDE_DECIMAL_TYPE
        )

    def shift(halves: Column, it: Column) -> Column:
        return try_add(try_multiply(halves, lit(_BASE)), 2 * it.value)

    # In halves of the ninth decimal. Rounding cannot tell an odd half from any other remainder.
    halves = try_add(aggregate(high, zero, shift), aggregate(low, zero, carry))
    half = when(count > 0, count).cast("decimal(19,0)") * 10 ** (
        _DIGITS_PER_GROUP - places
    )

    def rounded(total: Column) -> Column:
        steps = call_function(
            "div", total + when(total < 0, -half).otherwise(half), 2 * half
        )
        mean = (steps.cast("decimal(19,0)") / 10**places).try_cast(
            f"decimal(18,{places})"
        )
        return when(F.abs(total.cast("double") / half) < 4e18, mean)

    return transform(array(halves), rounded)[0]
