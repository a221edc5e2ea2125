"""Test column expressions against hand-computed results."""

import pytest

from ordermill.functions import numbers, orders, places, scores, times
from ordermill.schemas import ORDERS
from tests.support import values


def evaluate_expression(table_of, column, expression, inputs):
    df = table_of(f"{column} string", *({column: text} for text in inputs))
    return dict(values(df.withColumn("result", expression)))


def test_parse_time_accepts_only_valid_iso_timestamps_and_returns_utc(table_of):
    expected = {
        "2017-10-01 13:05:09": "2017-10-01 13:05:09",
        "  2017-10-01T13:05:09.25 ": "2017-10-01 13:05:09.250000",
        "2017-10-01": "2017-10-01 00:00:00",
        "2017-10-01 13:05": "2017-10-01 13:05:00",
        "2017-10-01T13:05Z": "2017-10-01 13:05:00",
        "2017-10-01T23:30:00-03:00": "2017-10-02 02:30:00",
        "2017-10-01 01:00+0230": "2017-09-30 22:30:00",
        "2018-03-11 02:30:00": "2018-03-11 02:30:00",
        "2018-03-11T02:30:00.000001": "2018-03-11 02:30:00.000001",
        "1969-12-31 23:59:59": "1969-12-31 23:59:59",
        "9999-12-31T23:59:59.999999": "9999-12-31 23:59:59.999999",
    }
    invalid_inputs = [
        None,
        "",
        "n/a",
        "2017",
        "2017-10",
        "10:00:00",
        "2017-1-1",
        "2017-02-30",
        "now",
    ]
    invalid_inputs += [
        "0000-00-00 00:00:00",
        "31/12/2017 10:00",
        "2017-10-01\n",
        "2017-10-01 25:00",
    ]
    invalid_inputs += [
        "2017-10-01 24:00:00",
        "2017-10-01 13:05:9Z",
        "2017-10-01 13:05:09 UTC",
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert (
        evaluate_expression(table_of, "text", times.parse_time("text"), expected)
        == expected
    )


def test_day_and_hour_truncation_uses_utc_before_and_after_epoch(table_of):
    df = table_of(
        "at timestamp", {"at": "1969-12-31 23:59:59.5"}, {"at": "2018-01-01 00:10:00"}
    )
    assert values(df.select(times.utc_day("at"), times.hour_start("at"))) == [
        ("1969-12-31", "1969-12-31 23:00:00"),
        ("2018-01-01", "2018-01-01 00:00:00"),
    ]


def test_score_parsers_accept_different_formats(table_of):
    inputs = [
        "5",
        "5.0",
        ".5",
        "10",
        " 4",
        "-1",
        "1.2.3",
        ".",
        "",
        "1e1",
        "5\n",
        "NaN",
        None,
    ]

    def parse_valid_scores(score_expr):
        parsed = evaluate_expression(table_of, "review_score", score_expr, inputs)
        return {text: score for text, score in parsed.items() if score is not None}

    expected_unsigned = {"5": 5, "5.0": 5, ".5": 0.5, "10": 10}
    assert parse_valid_scores(scores.star_score()) == {"5": 5}
    assert parse_valid_scores(scores.unsigned_score()) == expected_unsigned
    assert parse_valid_scores(scores.signed_score()) == expected_unsigned | {
        " 4": 4,
        "-1": -1,
    }


def test_means_round_ties_away_from_zero(table_of):
    cases = [("2.01", 2), ("-2.01", 2), ("0.01", 3), ("1.00", 0)]
    df = table_of(
        "total decimal(18,2), n bigint", *({"total": t, "n": n} for t, n in cases)
    )
    rounded_df = df.select("total", numbers.rounded_mean("total", "n", 2))
    assert dict(values(rounded_df)) == {
        "2.01": "1.01",
        "-2.01": "-1.01",
        "0.01": "0.00",
        "1.00": None,
    }


def test_evening_delivery_on_promised_day_is_on_time_by_date_but_not_timestamp(
    table_of,
):
    df = table_of(
        ORDERS,
        {
            "order": "evening",
            "delivered": "2018-01-05 18:00:00",
            "promised": "2018-01-05",
        },
        {"order": "early", "delivered": "2018-01-01", "promised": "2018-01-05"},
        {"order": "late", "delivered": "2018-01-08", "promised": "2018-01-05"},
        {"order": "open", "promised": "2018-01-05"},
        {"order": "unpromised", "delivered": "2018-01-08"},
    )
    result_df = df.select(
        "order_id", orders.is_on_time(), orders.is_on_time_by_day(), orders.days_late()
    )
    assert values(result_df) == [
        ("early", True, True, 0),
        ("evening", False, True, 0),
        ("late", False, False, 3),
        ("open", False, False, 0),
        ("unpromised", False, False, 0),
    ]


def test_great_circle_distance_ranges_from_zero_to_half_circumference(table_of):
    point_pairs = [
        (10, 20, 10, 20),
        (0, 0, 0, 90),
        (10, 20, -10, -160),
        (None, 0, 0, 0),
    ]
    df = table_of(
        "a double, b double, c double, d double",
        *(dict(zip("abcd", pair)) for pair in point_pairs),
    )
    distances = [km for (km,) in values(df.select(places.great_circle_km(*"abcd")))]
    assert distances == pytest.approx([0, 10007.543, 20015.087, None], abs=1e-3)


def test_normalise_city_name_strips_accents_punctuation_and_suffixes(table_of):
    expected = {
        "são vila": "saovila",
        "são vila": "saovila",
        "sao-vila, old quarter": "saovila",
        "sao vila / ql": "saovila",
        "sao vila - ql": "saovila",
        "...": None,
    }
    assert (
        evaluate_expression(
            table_of, "city", places.normalise_city_name("city"), expected
        )
        == expected
    )


def test_geokeys_do_not_collide_when_fields_contain_delimiters(table_of):
    df = table_of(
        "zip_prefix string, city string, state string",
        {"zip_prefix": '1","a', "city": "b", "state": "C"},
        {"zip_prefix": "1", "city": 'a","b', "state": "C"},
    )
    assert df.select(places.geokey()).distinct().count() == 2
