"""Shared test helpers for Spark sessions, sample data and comparison with the reference SQL."""

from __future__ import annotations

import csv
import datetime
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.runs import LakeConfig
from ordermill.schemas import ENTITIES
from ordermill.sources.exports import export_path
from ordermill.sources.tables import Table

# The tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def local_session() -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .appName("ordermill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str) -> str:
    """Return the sample export directory for the given scale factor."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{root}/{scale}"


def make_csv_layers(
    exports_dir: str, root: Path, line_terminator: str = "\r\n"
) -> LakeConfig:
    """Write the exports to the raw layer as CSV, without Spark, and return the lake config."""
    (root / "raw").mkdir()
    for entity in ENTITIES:
        with open(
            root / "raw" / f"{entity.name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file, list(entity.columns), lineterminator=line_terminator
            )
            writer.writeheader()
            writer.writerows(
                pq.read_table(export_path(exports_dir, entity.name)).to_pylist()
            )
    return LakeConfig(*(str(root / layer) for layer in ("raw", "silver", "gold")))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the exports in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("raw_*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float values first so floating-point error does not reorder them."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
        key=sort_key,
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or repr(
            left
        ) == repr(right)
    return left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} != {_column_types(expected_table)}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, not {expected_table.num_rows}"
    for left, right in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table), strict=True
    ):
        assert all(map(_values_equal, left, right)), f"{left} != {right}"


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as sorted tuples, with dates, times and decimals as strings."""

    def format_value(value: Any) -> Any:
        return (
            value
            if isinstance(value, int | float | str | None)
            else str(_normalize_value(value))
        )

    table = (df.select(*columns) if columns else df).toArrow()
    return sort_nulls_last(
        tuple(map(format_value, row.values())) for row in table.to_pylist()
    )


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Return the tuples sorted with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails on the executors when any row of ``df`` is read."""
    return df.filter("assert_true(rand() < 0, 'injected failure') IS NULL")


@contextmanager
def shuffle_sizes(spark: SparkSession, in_bytes: bool = False) -> Iterator[list[int]]:
    """Record the shuffle write size, in rows or bytes, of each stage run inside the block.

    The yielded list is populated when the block exits.
    """
    context, sizes = spark.sparkContext._jsc.sc(), []
    first_job_id = context.dagScheduler().numTotalJobs()
    yield sizes
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    for job in map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    ):
        for stage_id in filter(tracker.getStageInfo, job.stageIds if job else ()):
            last_attempt = context.statusStore().lastStageAttempt(stage_id)
            sizes.append(
                last_attempt.shuffleWriteBytes()
                if in_bytes
                else last_attempt.shuffleWriteRecords()
            )


def partition_files(table: Table) -> dict[str, set[str]]:
    """Return the table's data file names, grouped by partition value."""
    files: dict[str, set[str]] = {}
    for path in map(Path, table.read().inputFiles()):
        files.setdefault(path.parent.name.partition("=")[2], set()).add(path.name)
    return files


def get_changed_partitions(before: dict[str, set[str]], table: Table) -> set[str]:
    """Return the partitions written or removed since ``partition_files`` returned ``before``."""
    after = partition_files(table)
    return {value for value in before | after if before.get(value) != after.get(value)}
