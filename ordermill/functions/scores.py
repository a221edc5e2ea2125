"""Parsers for the review score, which arrives as free text.

Reports differ in how strictly they validate scores, so each parsing rule has its own function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, trim, when

STAR_SCORES = ("1", "2", "3", "4", "5")

_NUMBER_PATTERN = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def star_score() -> Column:
    """Parse the score as an integer if it is exactly ``1`` to ``5``; otherwise return null."""
    score = col("review_score")
    return when(score.isin(*STAR_SCORES), score.try_cast("int"))


def unsigned_score() -> Column:
    """Parse the score if it is an unsigned decimal such as ``4.5`` or ``10``; otherwise null."""
    score = col("review_score")
    return when(score.rlike(rf"^{_NUMBER_PATTERN}\z"), score.try_cast("double"))


def signed_score_text() -> Column:
    """Return the trimmed score string if it is a plain decimal with an optional sign, else null."""
    score = trim("review_score")
    return when(score.rlike(rf"^[+-]?{_NUMBER_PATTERN}\z"), score)


def signed_score() -> Column:
    """Return ``signed_score_text`` cast to double."""
    return signed_score_text().try_cast("double")
