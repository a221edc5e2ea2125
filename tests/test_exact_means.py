"""Test that mean review scores are exact for arbitrary-precision inputs."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest

from ordermill.kpis.reviews import review_day_kpis
from ordermill.plans.snapshots import REVIEW_DAY_KPIS
from ordermill.schemas import REVIEWS
from ordermill.streaming.kpis import track_review_days
from ordermill.streaming.run import StreamRun
from tests.support import values

HUGE_SCORE = "7" * 300
KNOWN_MEANS = {
    ("10000000000000000", "-10000000000000000", "3"): "1.000",
    ("4.0004999999999",): "4.000",
    (f"4.0004{'9' * 80}", f"4.0005{'0' * 79}1"): "4.001",
    (f"-0.001{'0' * 50}", f".{'0' * 70}1"): "0.000",
    ("-.001", "0"): "-0.001",
    (f" +{HUGE_SCORE}.", f"-000{HUGE_SCORE}", "junk", "1"): "0.333",
    ("999999999999999.9994",): "999999999999999.999",
    (HUGE_SCORE,): None,
    ("junk",): None,
}


def exact_mean(scores):
    mean = sum(map(Fraction, scores)) / len(scores)
    thousandths = int(abs(mean) * 1000 + Fraction(1, 2))
    return str(Decimal(thousandths if mean > 0 else -thousandths).scaleb(-3))


@pytest.fixture(scope="module")
def days(table_of):
    """Return a reviews DataFrame and the expected KPI row for each review day."""
    rng = random.Random(1)

    def generate_score():
        integer_part, fractional_part = (
            "".join(rng.choices("00599", k=rng.randint(1, n))) for n in (12, 30)
        )
        return f"{rng.choice('+-')}{integer_part}.{fractional_part}"

    random_scores = [
        [generate_score() for _ in range(rng.randint(1, 4))] for _ in range(300)
    ]
    cases = [
        *KNOWN_MEANS.items(),
        *((scores, exact_mean(scores)) for scores in random_scores),
    ]
    dated_cases = [(f"{year}-01-01", *case) for year, case in enumerate(cases, 2000)]
    reviews = (
        {"score": score, "created": day}
        for day, scores, _ in dated_cases
        for score in scores
    )
    return table_of(REVIEWS, *reviews), [
        (day, mean, len(scores)) for day, scores, mean in dated_cases
    ]


def test_batch_means_are_exact(days):
    reviews_df, expected = days
    assert values(review_day_kpis(reviews_df)) == expected


def test_streaming_means_are_exact(spark, days, warehouse, tmp_path):
    (reviews_df, expected), landing_dir = days, str(tmp_path / "landed")
    reviews_df.repartition(2).write.parquet(landing_dir)
    stream_df = (
        spark.readStream.schema(reviews_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(landing_dir)
    )
    track_review_days(
        stream_df, warehouse, StreamRun(str(tmp_path / "progress"))
    ).awaitTermination()
    assert values(warehouse.read(REVIEW_DAY_KPIS.name)) == expected
