"""Tests for warehouse table overwrites, failed writes and persistence across sessions."""

from dataclasses import replace

import pytest

from ordermill.sources.tables import TableSpec
from ordermill.sources.warehouse import Warehouse
from tests.support import (
    with_injected_failure,
    partition_files,
    get_changed_partitions,
    values,
)

COLUMNS = "day date, n int"
FIRST = "2018-01-01"
SECOND = "2018-01-02"
THIRD = "2018-01-03"
INITIAL_ROWS = [(FIRST, 1), (SECOND, 2), (None, 0)]


@pytest.fixture
def rows(table_of):
    return lambda *pairs: table_of(COLUMNS, *({"day": day, "n": n} for day, n in pairs))


@pytest.fixture(params=[None, "day"], ids=["whole", "by day"])
def table(request, warehouse, rows):
    counts_table = warehouse.declare(
        TableSpec("counts", COLUMNS, partition_by=request.param)
    )
    assert counts_table.read().isEmpty()
    counts_table.overwrite(rows(*INITIAL_ROWS))
    return counts_table


def read_stored_rows(table):
    """Return the rows in the table's directory, asserting that the catalog table matches."""
    stored_rows = values(table.read())
    assert values(table.spark.table(table.name), "day", "n") == stored_rows
    assert sorted(table.spark.table(table.name).columns) == ["day", "n"]
    return stored_rows


def test_overwrite_replaces_all_existing_rows(table, rows):
    assert read_stored_rows(table) == INITIAL_ROWS
    table.overwrite(rows((THIRD, 3)))
    assert read_stored_rows(table) == [(THIRD, 3)]
    table.overwrite(table.read().filter("n > 3"))
    assert read_stored_rows(table) == []


def test_replace_days_removes_empty_days_and_preserves_other_days(table, rows):
    for _ in range(2):
        table.replace_days(rows((THIRD, 3)), "day", [SECOND, THIRD, None])
        assert read_stored_rows(table) == [(FIRST, 1), (THIRD, 3)]


def test_failed_write_leaves_files_unchanged(table, rows):
    files_before = partition_files(table)
    with pytest.raises(Exception, match="injected failure"):
        table.overwrite(
            rows((FIRST, 5)).union(with_injected_failure(rows((SECOND, 6))))
        )
    assert get_changed_partitions(files_before, table) == set()
    assert read_stored_rows(table) == INITIAL_ROWS


def test_new_catalog_reads_existing_table_data(spark, warehouse, table, rows):
    table.replace_days(rows(), "day", [SECOND])
    reopened = Warehouse(spark, f"{warehouse.schema}_again", warehouse.location)
    assert read_stored_rows(reopened.declare(table.spec)) == [(FIRST, 1), (None, 0)]


def test_declare_rejects_schema_mismatch(warehouse, table):
    assert read_stored_rows(warehouse.declare(table.spec)) == INITIAL_ROWS
    with pytest.raises(ValueError, match="other columns"):
        warehouse.declare(replace(table.spec, columns="day date, n string"))


@pytest.mark.parametrize(
    "bad", [[(FIRST, 1), (FIRST, 2)], [(None, 1)]], ids=["repeated", "null"]
)
def test_primary_key_is_enforced(warehouse, rows, bad):
    keyed_table = warehouse.declare(TableSpec("keyed", COLUMNS, primary_key=("day",)))
    with pytest.raises(Exception, match="null or repeated primary key"):
        keyed_table.overwrite(rows(*bad))
    assert read_stored_rows(keyed_table) == []


def test_overwrite_rejects_missing_columns_wrong_types_and_overflow(warehouse, rows):
    counts_table = warehouse.declare(TableSpec("counts", COLUMNS))
    df = rows((FIRST, 1))
    with pytest.raises(ValueError, match="n is missing"):
        counts_table.overwrite(df.drop("n"))
    with pytest.raises(TypeError, match="n is string"):
        counts_table.overwrite(df.selectExpr("day", "string(n) AS n"))
    with pytest.raises(Exception, match="OVERFLOW"):
        counts_table.overwrite(df.selectExpr("day", "n + 9999999999 AS n"))
    counts_table.overwrite(df.selectExpr("bigint(n) AS n", "'extra' AS note", "day"))
    assert read_stored_rows(counts_table) == [(FIRST, 1)]


@pytest.mark.parametrize(
    ("declared", "value"), [("int", "1.7D"), ("decimal(18,2)", "1.239")]
)
def test_overwrite_rejects_lossy_numeric_casts(spark, warehouse, declared, value):
    numbers_table = warehouse.declare(TableSpec("numbers", f"n {declared}"))
    with pytest.raises(Exception, match="would change"):
        numbers_table.overwrite(spark.range(1).selectExpr(f"{value} AS n"))
    assert numbers_table.overwrite(spark.range(1).selectExpr("2.0D AS n")) == 1


def test_replace_allows_schema_and_partitioning_changes(warehouse, rows):
    assert warehouse.replace("copy", rows(*INITIAL_ROWS)) == 3
    assert warehouse.replace("copy", rows((THIRD, 3)).toDF("day", "m"), "day") == 1
    assert values(warehouse.read("copy"), "day", "m") == [(THIRD, 3)]


def test_warehouse_location_supports_special_characters(spark, rows, tmp_path):
    warehouse = Warehouse(spark, "oddly_placed", str(tmp_path / "the team's data"))
    for _ in range(2):
        counts_table = warehouse.declare(
            TableSpec("counts", COLUMNS, partition_by="day")
        )
        counts_table.overwrite(rows(*INITIAL_ROWS))
    assert read_stored_rows(counts_table) == INITIAL_ROWS


def test_read_range_prunes_partitions(warehouse, rows):
    partitioned_table = warehouse.declare(
        TableSpec("counts", COLUMNS, partition_by="day")
    )
    partitioned_table.overwrite(rows(*INITIAL_ROWS, (THIRD, 3)))
    actual = partitioned_table.read_range(SECOND, THIRD)
    assert values(actual) == [(SECOND, 2), (THIRD, 3)]
    scanned_partitions = {path.split("/")[-2] for path in actual.inputFiles()}
    assert scanned_partitions == {f"day={SECOND}", f"day={THIRD}"}


def test_new_catalog_attaches_latest_table_layout(spark, warehouse, rows):
    warehouse.replace("copy", rows((THIRD, 3)))
    warehouse.replace("copy", rows(*INITIAL_ROWS), "day")
    warehouse.declare(TableSpec("never_filled", COLUMNS))
    reopened = Warehouse(spark, f"{warehouse.schema}_again", warehouse.location)
    reopened.attach_stored_tables()
    assert values(reopened.read("copy"), "day", "n") == INITIAL_ROWS
