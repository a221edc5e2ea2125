"""Shared fixtures: the Spark session, input directories and DataFrame factories."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampType

from ordermill.functions.times import parse_time
from ordermill.schemas import ORDERS
from ordermill.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_exports, write_exports
from tests.support import local_session, sample_dir

# Short aliases for the columns that tests set most often.
_COLUMN_ALIASES = {
    "order": "order_id",
    "customer": "customer_id",
    "product": "product_id",
    "seller": "seller_id",
    "status": "order_status",
    "purchased": "order_purchase_timestamp",
    "delivered": "order_delivered_customer_date",
    "promised": "order_estimated_delivery_date",
    "score": "review_score",
    "created": "review_creation_date",
    "value": "payment_value",
}


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    # Results must not depend on the session time zone, so use one with an unusual UTC offset.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def sample_exports():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_exports(spark, tmp_path_factory):
    return write_edge_case_exports(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def hot_exports(spark, tmp_path_factory):
    return write_edge_case_exports(tmp_path_factory.mktemp("hot"), hot_rows=1_500)


@pytest.fixture(scope="session")
def empty_exports(spark, tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def table_of(spark):
    """Build a typed DataFrame from an entity or DDL and row dicts; omitted columns are null."""

    def build(entity_or_ddl, *rows):
        schema = StructType.fromDDL(
            entity_or_ddl if isinstance(entity_or_ddl, str) else entity_or_ddl.schema
        )
        resolved_rows = [
            {_COLUMN_ALIASES.get(key, key): value for key, value in row.items()}
            for row in rows
        ]
        assert all(set(row) <= set(schema.names) for row in resolved_rows)
        string_rows = [
            {key: str(row[key]) for key in row if row[key] is not None}
            for row in resolved_rows
        ]
        string_schema = pa.schema([(name, pa.string()) for name in schema.names])
        string_df = spark.createDataFrame(
            pa.Table.from_pylist(string_rows, string_schema)
        )
        return string_df.withColumns(
            {
                field.name: (
                    parse_time(field.name)
                    if field.dataType == TimestampType()
                    else col(field.name).cast(field.dataType)
                )
                for field in schema
            }
        )

    return build


@pytest.fixture(scope="session")
def updates_of(table_of):
    """Build a typed DataFrame of order updates."""
    ddl = (
        f"update_id bigint, changed_at timestamp, landed_at timestamp, {ORDERS.schema}"
    )
    return lambda *rows: table_of(ddl, *rows)
