"""Copy warehouse tables to the database that a dashboard tool reads.

The target is a schema in any Spark catalog. For a relational database, configure Spark's
``JDBCTableCatalog``, which keeps the connection URL and credentials in the Spark configuration.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from contextlib import ExitStack

from pyspark.sql import DataFrame

from ordermill.sources.tables import sql_name
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def mirror_tables(
    warehouse: Warehouse,
    table_names: Iterable[str],
    target: str,
    connections: int | None = None,
) -> dict[str, int]:
    """Replace tables in the ``target`` schema (``catalog.schema``) and return their row counts.

    ``connections`` caps the number of concurrent write tasks, which a database may require.
    """
    spark = warehouse.spark
    namespace = target.split(".")
    if namespace in (
        [warehouse.schema],
        [spark.catalog.currentCatalog(), warehouse.schema],
    ):
        raise ValueError("a warehouse cannot be its own mirror")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {sql_name(*namespace)}")
    row_counts = {}
    for name in table_names:
        df = warehouse.read(name)
        row_counts[name] = _stage_and_swap(
            df.coalesce(connections) if connections else df, namespace, name
        )
        log.info("mirrored %s: %d rows", name, row_counts[name])
    return row_counts


def _stage_and_swap(df: DataFrame, namespace: list[str], name: str) -> int:
    """Load a staging table, swap it in once it is complete, and return its row count.

    The database commits each task independently, so a retried task may write duplicate rows.
    Comparing row counts catches this before dashboards see the data. The old table is kept as a
    backup until the swap succeeds, and is restored if it fails.
    """
    spark = df.sparkSession
    suffix = uuid.uuid4().hex[:12]
    staging_table = f"{name}_new_{suffix}"
    backup_table = f"{name}_old_{suffix}"

    def rename_table(table: str, new_name: str) -> None:
        spark.sql(
            f"ALTER TABLE {sql_name(*namespace, table)} RENAME TO {sql_name(new_name)}"
        )

    def drop_table(table: str) -> None:
        spark.sql(f"DROP TABLE IF EXISTS {sql_name(*namespace, table)}")

    with ExitStack() as rollback:
        rollback.callback(drop_table, staging_table)
        df.writeTo(sql_name(*namespace, staging_table)).create()
        source_count = df.count()
        staged_count = spark.table(sql_name(*namespace, staging_table)).count()
        if staged_count != source_count:
            raise RuntimeError(
                f"{name} has {source_count} rows, but {staged_count} arrived"
            )
        if spark.catalog.tableExists(sql_name(*namespace, name)):
            rename_table(name, backup_table)
            rollback.callback(rename_table, backup_table, name)
        rename_table(staging_table, name)
        rollback.pop_all()
    drop_table(backup_table)
    return source_count
