"""Daily review KPIs. Invalid scores count as reviews but are excluded from the mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline_outer,
    struct,
)

from ordermill.functions.digits import (
    split_digit_groups,
    sum_digit_groups,
    average_digit_groups,
)
from ordermill.functions.numbers import divide_or_null
from ordermill.functions.orders import purchase_day
from ordermill.functions.scores import signed_score_text, unsigned_score
from ordermill.functions.times import utc_day


def compute_review_kpis_for_days(days: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the mean score, count and five-star share of reviews created on each ``date_key``.

    Dates without reviews are filled with zeros.
    """
    daily_reviews = reviews.groupBy(
        utc_day("review_creation_date").alias("date_key")
    ).agg(
        avg(unsigned_score()).alias("avg_review_score"),
        count("*").alias("n_reviews"),
        divide_or_null(count_if(col("review_score") == "5"), count("*")).alias(
            "pct_5_star"
        ),
    )
    return days.join(daily_reviews, "date_key", "left").fillna(0)


def review_kpis(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute review KPIs for each day with orders, joining reviews by date rather than order."""
    days = orders.select(purchase_day().alias("date_key")).distinct().dropna()
    return compute_review_kpis_for_days(days, reviews)


def review_day_kpis(reviews: DataFrame) -> DataFrame:
    """Compute the rounded mean score and count of scored reviews per day.

    Groups by creation date, falling back to answer date. The mean uses exact arithmetic for scores
    of any length.
    """
    return compute_review_day_means(compute_review_day_sums(reviews))


def compute_review_day_sums(reviews: DataFrame) -> DataFrame:
    """Sum the scores' digit groups by date and place value; invalid scores have a null ``place``.

    This is a single aggregation, so it also works on a streaming DataFrame.
    """
    review_date = utc_day(coalesce("review_creation_date", "review_answer_timestamp"))
    return (
        reviews.filter(col("review_score") != "")
        .select(review_date.alias("date"), signed_score_text().alias("score"))
        .select("date", inline_outer(split_digit_groups(col("score"))))
        .groupBy("date", "place")
        .agg(sum_digit_groups(col("value")).alias("value"), count("*").alias("reviews"))
    )


def compute_review_day_means(digit_sums: DataFrame) -> DataFrame:
    """Compute the daily mean score and review count from ``compute_review_day_sums`` output."""
    daily_sums = digit_sums.groupBy("date").agg(
        collect_list(struct("place", "value")).alias("sums"),
        F.sum(expr("if(place = 0, reviews, 0)")).alias("numbers"),
        F.sum(expr("if(place != 0, 0, reviews)")).alias("n_reviews"),
    )
    mean = average_digit_groups(col("sums"), col("numbers"), 3)
    return daily_sums.select("date", mean.alias("avg_review_score"), "n_reviews")
