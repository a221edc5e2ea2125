"""Numeric surrogate keys for long string ids, for jobs that shuffle each id many times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize

_NUMBER = "_number"


class OrdinalEncoder:
    """Order-preserving mapping from a column's distinct non-null values to positive integers."""

    def __init__(self, df: DataFrame, column: str) -> None:
        ids = df.select(column).dropna().distinct().orderBy(column)
        mapping = ids.withColumn(_NUMBER, monotonically_increasing_id() + 1)
        self._column = column
        self._numbers = materialize(mapping, "numbers")

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ids with their surrogate keys, dropping rows with unmapped ids."""
        joined = lookup_join(df, self._numbers, self._column, "inner")
        return joined.withColumn(self._column, col(_NUMBER)).drop(_NUMBER)

    def decode(self, df: DataFrame, skewed: bool = True) -> DataFrame:
        """Restore the original ids. See ``lookup_join`` for ``skewed``."""
        encoded = df.withColumnRenamed(self._column, _NUMBER)
        return lookup_join(encoded, self._numbers, _NUMBER, "inner", skewed).select(
            *df.columns
        )
