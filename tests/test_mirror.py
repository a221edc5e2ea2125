"""Test warehouse table mirroring, using a second schema in the session catalog as the target."""

import pytest

from ordermill.plans.mirror import mirror_tables
from ordermill.sources.warehouse import Warehouse
from tests.support import with_injected_failure, values


@pytest.fixture
def target(spark, warehouse):
    target_warehouse = Warehouse.scratch(spark)
    warehouse.replace("numbers", spark.range(3))
    assert mirror_tables(warehouse, ["numbers"], target_warehouse.schema) == {
        "numbers": 3
    }
    return target_warehouse


def table_names(target):
    return [table.name for table in target.spark.catalog.listTables(target.schema)]


def test_mirror_overwrites_existing_table(spark, warehouse, target):
    warehouse.replace("numbers", spark.range(7, 9))
    mirror_tables(
        warehouse, ["numbers"], f"spark_catalog.{target.schema}", connections=1
    )
    assert values(target.read("numbers")) == [(7,), (8,)]
    assert table_names(target) == ["numbers"]


def test_failed_copy_preserves_target_and_leaves_no_staging_table(
    spark, warehouse, target, monkeypatch
):
    monkeypatch.setattr(
        warehouse, "read", lambda _name: with_injected_failure(spark.range(5))
    )
    with pytest.raises(Exception, match="injected failure"):
        mirror_tables(warehouse, ["numbers"], target.schema)
    assert values(target.read("numbers")) == [(0,), (1,), (2,)]
    assert table_names(target) == ["numbers"]


def test_failed_swap_rolls_back_to_previous_table(
    spark, warehouse, target, monkeypatch
):
    def fail_staging_rename(statement, original_sql=spark.sql):
        if "RENAME" in statement and "numbers_new_" in statement:
            raise OSError("injected failure")
        return original_sql(statement)

    warehouse.replace("numbers", spark.range(7, 9))
    monkeypatch.setattr(spark, "sql", fail_staging_rename)
    with pytest.raises(OSError, match="injected failure"):
        mirror_tables(warehouse, ["numbers"], target.schema)
    assert values(target.read("numbers")) == [(0,), (1,), (2,)]
    assert table_names(target) == ["numbers"]


def test_rejects_same_source_and_target_schema(warehouse):
    with pytest.raises(ValueError, match="own mirror"):
        mirror_tables(warehouse, [], f"spark_catalog.{warehouse.schema}")
