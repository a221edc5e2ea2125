"""Declared tables: Parquet folders that are registered in the session's catalog.

Every write is a dynamic partition overwrite. Spark stages the new files and moves them into place
only once the whole job has succeeded, so a failed job leaves the existing rows readable, and a job
may read the table that it overwrites. An unpartitioned table is written as the single partition
``snapshot=current`` to get the same guarantees. There are no cross-table transactions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    assert_true,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import NumericType, StructType

from ordermill.operators.days import Days, exclude_days, filter_to_days
from ordermill.sources import folders
from ordermill.sources.lake import (
    clustered,
    is_compactly_partitioned_by,
    overwrite_dynamic_partitions,
    read_folder,
)

_SNAPSHOT, _CURRENT = "snapshot", "current"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its DDL schema, primary key and partition column."""

    name: str
    columns: str
    primary_key: tuple[str, ...] = ()
    partition_by: str | None = None


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` with exactly the columns and types of ``schema``.

    Missing columns and type mismatches are rejected, except for casts between numeric types. A
    lossy numeric cast fails the job.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {}
    for field in schema:
        if field.name not in source_types:
            raise ValueError(f"the declared column {field.name} is missing")
        dtypes = (source_types[field.name], field.dataType)
        source_type, target_type = (dtype.simpleString() for dtype in dtypes)
        if source_type == target_type:
            continue
        if not all(isinstance(dtype, NumericType) for dtype in dtypes):
            raise TypeError(
                f"column {field.name} is {source_type}, but is declared as {target_type}"
            )
        value = col(sql_name(field.name))
        is_lossless = value.cast(target_type).cast(source_type).eqNullSafe(value)
        cast_error = raise_error(
            f"a value of {field.name} would change as {target_type}"
        )
        casts[field.name] = when(is_lossless, value.cast(target_type)).otherwise(
            cast_error
        )
    return df.withColumns(casts).to(schema)


def sql_name(*parts: str) -> str:
    """Build a quoted, optionally qualified Spark SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def to_sql_literal(value: str | None) -> str:
    """Format a string or None as a Spark SQL literal."""
    return (
        "null"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


class Table:
    """A warehouse table returned by ``Warehouse.declare``. Concurrent writes are not supported."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, name: str, root: str
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = name
        self.schema = StructType.fromDDL(spec.columns)
        self._root = root
        self._partition = spec.partition_by
        layout = (
            f"by_{self._partition}" if self._partition else f"{_SNAPSHOT}={_CURRENT}"
        )
        self.folder = f"{root}/{layout}"

    def read(self) -> DataFrame:
        """Read all rows."""
        return read_folder(self.spark, self.folder, self.schema)

    def read_days(self, days: Days) -> DataFrame:
        """Read the given days; other partitions are pruned without being listed."""
        filtered_df = filter_to_days(
            self.spark.table(self.name), col(self._partition), days
        )
        return filtered_df.select(*self.schema.names)

    def read_range(self, first_day: str, last_day: str) -> DataFrame:
        """Read an inclusive date range; other partitions are pruned without being listed."""
        in_range = col(self._partition).between(first_day, last_day)
        return self.spark.table(self.name).filter(in_range).select(*self.schema.names)

    def overwrite(self, df: DataFrame, in_place: bool = False) -> int:
        """Overwrite the whole table and return the number of rows written."""
        row_count, written_partitions = self.write_files(df, in_place)
        self.update_partitions(written_partitions)
        return row_count

    def overwrite_partitions(
        self, df: DataFrame, replaced: Days = (), in_place: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``replaced``."""
        _, written_partitions = self.write_files(df, in_place)
        self.update_partitions(written_partitions, replaced)

    def replace_days(
        self, df: DataFrame, day_column: str, days: Days, in_place: bool = False
    ) -> None:
        """Replace the rows for ``days`` with ``df``; days with no replacement rows are deleted."""
        if not days:
            return
        if self._partition == day_column:
            self.overwrite_partitions(df, days, in_place)
        else:
            retained_df = exclude_days(self.read(), col(day_column), days)
            self.overwrite(retained_df.unionByName(conform_to_schema(df, self.schema)))

    def amend_days(self, retained_df: DataFrame, new_df: DataFrame, days: Days) -> None:
        """Overwrite the ``days`` partitions with ``retained_df``, read from them, plus ``new_df``.

        Retained rows are copied without a shuffle, and new rows go to separate files. Once the
        partitions have accumulated too many files, all rows are shuffled to compact them.
        """
        if in_place := is_compactly_partitioned_by(
            self.read_days(days), self._partition
        ):
            new_df = new_df.hint("rebalance", self._partition)
        self.replace_days(
            retained_df.unionByName(new_df), self._partition, days, in_place
        )

    def register(self) -> None:
        """Register the table in the catalog, including any data already in its folder."""
        folder_existed = folders.exists(self.spark, self.folder)
        folders.make_folder(self.spark, self.folder)
        partitioning = (
            f"PARTITIONED BY ({sql_name(self._partition)})" if self._partition else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self.spec.columns}) USING parquet {partitioning} "
            f"LOCATION {to_sql_literal(self.folder)}"
        )
        if self._partition and folder_existed:
            self.spark.catalog.recoverPartitions(self.name)

    def is_registered(self) -> bool:
        """Return whether the catalog entry matches this table's location and schema."""
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )
        fields = StructType.fromDDL(self.spec.columns)
        declared_types = {field.name: field.dataType.simpleString() for field in fields}
        catalog_types = dict(self.spark.table(self.name).dtypes)
        return (
            metadata.get("location") == self.folder and catalog_types == declared_types
        )

    def is_stored_otherwise(self) -> bool:
        """Return whether the table exists in storage with a different partition layout."""
        root_exists = folders.exists(self.spark, self._root)
        return root_exists and not folders.exists(self.spark, self.folder)

    def write_files(
        self, df: DataFrame, in_place: bool = False
    ) -> tuple[int, set[str | None]]:
        """Stage and commit ``df``; return the row count and the partitions written.

        Set ``in_place`` to skip the shuffle if rows are already clustered by partition.
        """
        df = self._with_key_enforced(conform_to_schema(df, self.schema))
        if self._partition is None:
            return self._write_whole(df), set()
        return self._write_partitions(df, in_place)

    def update_partitions(self, written: Days, replaced: Days | None = None) -> None:
        """Sync the catalog's partitions after a write.

        Partitions in ``replaced`` (default: all) that were not ``written`` are emptied and dropped.
        """
        if self._partition is not None:
            if written:
                clauses = " ".join(map(self._partition_clause, written))
                self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
            for value in self._stale_partitions(written, replaced):
                self._empty_partition(value)
        self.spark.catalog.refreshTable(self.name)

    def _write_whole(self, df: DataFrame) -> int:
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        snapshot_df = observed_df.withColumn(_SNAPSHOT, lit(_CURRENT))
        overwrite_dynamic_partitions(snapshot_df, self._root, _SNAPSHOT)
        if not observation.get["rows"]:
            # A dynamic overwrite with no rows leaves the old data, so clear it explicitly.
            df.limit(0).write.parquet(self.folder, mode="overwrite")
        return observation.get["rows"]

    def _write_partitions(
        self, df: DataFrame, in_place: bool
    ) -> tuple[int, set[str | None]]:
        observation = Observation()
        metric_exprs = (
            count("*").alias("rows"),
            collect_set(self._partition).cast("array<string>").alias("values"),
            count_if(col(self._partition).isNull()).alias("nulls"),
        )
        with clustered(df, self._partition, in_place) as clustered_df:
            overwrite_dynamic_partitions(
                clustered_df.observe(observation, *metric_exprs),
                self.folder,
                self._partition,
            )
        metrics = observation.get
        return metrics["rows"], set(metrics["values"]) | (
            {None} if metrics["nulls"] else set()
        )

    def _with_key_enforced(self, df: DataFrame) -> DataFrame:
        key = self.spec.primary_key
        if not key:
            return df
        key_not_null = expr(
            " AND ".join(f"{sql_name(column)} IS NOT NULL" for column in key)
        )
        counted_df = df.withColumn(
            "_key_rows", count_if(key_not_null).over(Window.partitionBy(*key))
        )
        error_message = (
            f"null or repeated primary key ({', '.join(key)}) in {self.spec.name}"
        )
        validated_df = counted_df.filter(
            assert_true(col("_key_rows") == 1, error_message).isNull()
        )
        return validated_df.drop("_key_rows")

    def _stale_partitions(
        self, written: Days, replaced: Days | None
    ) -> set[str | None]:
        if replaced is None:
            return self._registered_partitions() - set(written)
        unwritten = set(replaced) - set(written)
        return unwritten & self._registered_partitions() if unwritten else unwritten

    def _registered_partitions(self) -> set[str | None]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = {row[0].partition("=")[2] for row in partition_rows}
        return {None if value == _NULL_PARTITION else value for value in values}

    def _partition_clause(self, value: str | None) -> str:
        return f"PARTITION ({sql_name(self._partition)} = {to_sql_literal(value)})"

    def _empty_partition(self, value: str | None) -> None:
        clause = self._partition_clause(value)
        nulls = ["null" for name in self.schema.names if name != self._partition]
        empty_query = f"SELECT {', '.join(nulls)} WHERE false"
        self.spark.sql(f"INSERT OVERWRITE {self.name} {clause} {empty_query}")
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clause}")
