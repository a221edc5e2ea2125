"""The warehouse: a schema in the session's catalog, which dashboards query by table name."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources import folders
from ordermill.sources.lake import read_folder
from ordermill.sources.scratch import new_scratch_path
from ordermill.sources.tables import Table, TableSpec, sql_name, to_sql_literal


class Warehouse:
    """A catalog schema. If it does not exist, it is created, at ``location`` if given."""

    def __init__(
        self, spark: SparkSession, schema: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.schema = schema
        location_clause = f"LOCATION {to_sql_literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {sql_name(schema)} {location_clause}")
        self.location = dict(
            spark.sql(f"DESCRIBE SCHEMA {sql_name(schema)}").collect()
        )["Location"]

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space for trial runs."""
        schema = f"ordermill_{uuid.uuid4().hex}"
        return cls(spark, schema, new_scratch_path(spark, "warehouse"))

    def has(self, name: str) -> bool:
        """Return whether the named table or view exists."""
        return self.spark.catalog.tableExists(sql_name(self.schema, name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view through the catalog, as SQL users see it."""
        return self.spark.table(sql_name(self.schema, name))

    def declare(self, spec: TableSpec) -> Table:
        """Get or create the table for ``spec``. Raise if an existing table does not match it."""
        table = self._table(spec)
        if table.is_stored_otherwise():
            raise ValueError(f"{table.name} is stored with other partitions")
        if not self.has(spec.name):
            table.register()
        elif not table.is_registered():
            raise ValueError(
                f"{table.name} exists with other columns or in another place"
            )
        return table

    def declare_view(
        self, name: str, table: Table, columns: Sequence[str] = (), where: str = "true"
    ) -> None:
        """Create or replace a view of a table; by default all rows and columns, in schema order."""
        select_list = ", ".join(map(sql_name, columns or table.schema.names))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {sql_name(self.schema, name)} "
            f"AS SELECT {select_list} FROM {table.name} WHERE {where}"
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        in_place: bool = False,
    ) -> int:
        """Create or replace the named table from ``df`` and return the number of rows written."""
        table = self._table_like(df, name, partition_by)
        row_count, written_partitions = table.write_files(df, in_place)
        if self.has(name) and not table.is_registered():
            self.spark.sql(f"DROP TABLE {table.name}")
        if not self.has(name):
            table.register()
        table.update_partitions(written_partitions)
        return row_count

    def attach_stored_tables(self) -> None:
        """Register tables that exist in the warehouse folder but are missing from the catalog.

        Without a metastore the catalog is lost when the session ends, but the files persist. If a
        table has been stored in several layouts, the most recently modified one is used.
        """
        paths = folders.list_paths_by_mtime(
            self.spark, f"{self.location}/*.table/[a-z]*"
        )
        latest_paths = {
            path.split("/")[-2].removesuffix(".table"): path for path in paths
        }
        for name, path in latest_paths.items():
            layout = path.rpartition("/")[2]
            partition_by = (
                layout.removeprefix("by_") if layout.startswith("by_") else None
            )
            data_glob = (
                f"{path}/{partition_by}=*/part-*" if partition_by else f"{path}/part-*"
            )
            if not self.has(name) and folders.glob_exists(self.spark, data_glob):
                self._table_like(
                    read_folder(self.spark, path), name, partition_by
                ).register()

    def _table_like(self, df: DataFrame, name: str, partition_by: str | None) -> Table:
        columns = ", ".join(
            f"{sql_name(column)} {dtype}" for column, dtype in df.dtypes
        )
        return self._table(TableSpec(name, columns, partition_by=partition_by))

    def _table(self, spec: TableSpec) -> Table:
        name = sql_name(self.schema, spec.name)
        return Table(self.spark, spec, name, f"{self.location}/{spec.name}.table")
