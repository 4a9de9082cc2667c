"""Register warehouse tables and their comments in the Spark catalog for SQL users and dashboards."""

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Column
from pyspark.sql.types import StructField

from queixario.storage.dictionary import (
    LAYER_COMMENTS,
    TABLE_COMMENTS,
    get_column_comment,
)
from queixario.storage.loads import StoredTable
from queixario.storage.partitions import NULL_PARTITION_VALUE

LAYERS = tuple(LAYER_COMMENTS)
AUDIT_LOG = "site_audit_log"


def get_layer(table: str) -> str:
    """Return the layer from the table name's prefix. The audit log has no layer prefix and belongs to bronze."""
    return "bronze" if table == AUDIT_LOG else table.partition("_")[0]


@dataclass(frozen=True)
class Catalog:
    """Manages the `<prefix>_<layer>` schemas. Their tables are external, so dropping one deletes no files."""

    spark: SparkSession
    prefix: str

    def __post_init__(self) -> None:
        if not (self.prefix.isascii() and self.prefix.isidentifier()):
            raise ValueError(f"{self.prefix!r} cannot start a schema name")

    def full_name(self, table: str) -> str:
        return f"{self.prefix}_{get_layer(table)}.{table}"

    def create_schema(self, layer: str, location: str) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.prefix}_{layer} COMMENT :comment LOCATION :location",
            args={"comment": LAYER_COMMENTS[layer], "location": location},
        )

    def schemas(self) -> dict[str, str]:
        """Return the existing layer schemas as a mapping of name to comment."""
        pattern = "|".join(f"{self.prefix}_{layer}" for layer in LAYERS)
        return {
            schema.name: schema.description
            for schema in self.spark.catalog.listDatabases(pattern)
        }

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def publish(
        self,
        table: str,
        stored_table: StoredTable,
        moved_partitions: Collection[str] | None = None,
    ) -> None:
        """Register the current locations of the table and its `moved_partitions` (all partitions by default).

        An existing entry is updated in place. It is recreated if columns were removed or changed, which Spark cannot alter.
        """
        full_name = self.full_name(table)
        if not (self.has(table) and self._adapt(table, stored_table)):
            self.withdraw(table)
            partition_clause = (
                f"PARTITIONED BY ({', '.join(stored_table.partition_by)})"
                if stored_table.partition_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {full_name} ({_format_columns_ddl(stored_table.schema)}) USING parquet {partition_clause} "
                f"COMMENT {_quote_literal(TABLE_COMMENTS.get(table, ''))} LOCATION {_quote_literal(stored_table.newest_load)}"
            )
        if stored_table.partition_by:
            self._point_partitions(full_name, stored_table.folders, moved_partitions)
        self.spark.catalog.refreshTable(full_name)

    def columns(self, table: str) -> list[Column]:
        return self.spark.catalog.listColumns(self.full_name(table))

    def withdraw(self, table: str) -> None:
        if not self.has(table):
            return
        full_name = self.full_name(table)
        if self.spark.catalog.getTable(full_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{full_name} belongs to someone else; choose another catalog prefix"
            )
        self.spark.sql(f"DROP TABLE {full_name}")

    def _adapt(self, table: str, stored_table: StoredTable) -> bool:
        """Alter the existing entry if it only needs added columns and a new location. Return False otherwise."""
        full_name = self.full_name(table)
        catalog_columns = self.columns(table)
        target_columns = {
            (field.name, field.dataType.simpleString()) for field in stored_table.schema
        }
        if (
            self.spark.catalog.getTable(full_name).tableType != "EXTERNAL"
            or not target_columns.issuperset(
                (column.name, column.dataType) for column in catalog_columns
            )
            or [column.name for column in catalog_columns if column.isPartition]
            != stored_table.partition_by
        ):
            return False
        existing_names = {column.name for column in catalog_columns}
        if new_fields := [
            field for field in stored_table.schema if field.name not in existing_names
        ]:
            self.spark.sql(
                f"ALTER TABLE {full_name} ADD COLUMNS ({_format_columns_ddl(new_fields)})"
            )
        self.spark.sql(
            f"ALTER TABLE {full_name} SET LOCATION {_quote_literal(stored_table.newest_load)}"
        )
        return True

    def _point_partitions(
        self,
        full_name: str,
        locations: Mapping[str, str],
        moved_partitions: Collection[str] | None,
    ) -> None:
        existing_partitions = {
            path for (path,) in self.spark.sql(f"SHOW PARTITIONS {full_name}").collect()
        }
        if new_specs := " ".join(
            f"{_format_partition_spec(path)} LOCATION {_quote_literal(locations[path])}"
            for path in locations.keys() - existing_partitions
        ):
            self.spark.sql(f"ALTER TABLE {full_name} ADD {new_specs}")
        for path in existing_partitions.intersection(
            locations if moved_partitions is None else moved_partitions
        ):
            self.spark.sql(
                f"ALTER TABLE {full_name} {_format_partition_spec(path)} SET LOCATION {_quote_literal(locations[path])}"
            )
        if stale_specs := ", ".join(
            map(_format_partition_spec, existing_partitions - locations.keys())
        ):
            self.spark.sql(f"ALTER TABLE {full_name} DROP {stale_specs}")


def _format_columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()} COMMENT {_quote_literal(get_column_comment(field.name))}"
        for field in fields
    )


def _format_partition_spec(path: str) -> str:
    return (
        f"PARTITION ({path.replace('/', ', ').replace(NULL_PARTITION_VALUE, 'NULL')})"
    )


def _quote_literal(value: object) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", str(value)) + "'"
