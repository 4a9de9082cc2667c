"""Named Parquet tables in bronze, silver and gold layers, stored at `<root>/build-<number>/<layer>/<table>`."""

import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from queixario.operators.columns import union_by_name
from queixario.session import run_concurrently
from queixario.storage.catalog import LAYERS, Catalog, get_layer
from queixario.storage.folders import SharedPath
from queixario.storage.loads import (
    StoredTable,
    find_latest_completed_load,
    get_next_load_path,
    read_table_metadata,
    write_load,
)
from queixario.storage.partitions import Partitions
from queixario.storage.scratch import generate_scratch_path

log = logging.getLogger(__name__)

_MAX_LOGGED_REPORT_ROWS = 50


class MissingTableError(LookupError):
    """Raised when a table was never written or its only write did not complete."""


class Warehouse:
    """Manages the tables under `root`. With a `catalog_prefix`, they are registered as `<prefix>_<layer>.<table>`.

    Overwrites are atomic, and no operation deletes files.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ):
        self.spark = spark
        self.root = SharedPath(spark, root).absolute()
        self.catalog = Catalog(spark, catalog_prefix) if catalog_prefix else None
        builds = self.root.children("build-")
        self.build = builds[-1] if builds else self.root.next_numbered("build-")
        if self.catalog:
            for table in filterfalse(self.catalog.has, self.tables()):
                self._publish(table)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under `spark.checkpoint.dir` for jobs that are not given one."""
        return cls(spark, str(generate_scratch_path(spark, "warehouse")))

    def in_catalog(self) -> "Warehouse":
        """Return a warehouse with the same tables registered in the catalog, generating a prefix if needed."""
        return (
            self
            if self.catalog
            else Warehouse(self.spark, str(self.root), f"scratch_{uuid.uuid4().hex}")
        )

    def create_layers(self, layers: Iterable[str] = LAYERS) -> None:
        """Create each layer's directory and catalog schema if they do not exist."""
        for layer in layers:
            (self.build / layer).mkdir()
            if self.catalog:
                self.catalog.create_schema(layer, str(self.root / "schemas" / layer))

    def reset(self) -> None:
        """Unregister the current tables and start a new build directory with three empty layers."""
        if self.catalog:
            for table in self.tables():
                self.catalog.withdraw(table)
        self.build = self.root.next_numbered("build-")
        self.create_layers()

    def tables(self, layers: Iterable[str] = LAYERS) -> list[str]:
        table_dirs = (
            table_dir
            for layer in layers
            for table_dir in (self.build / layer).children()
        )
        return [
            table_dir.name for table_dir in table_dirs if self.exists(table_dir.name)
        ]

    def exists(self, table: str) -> bool:
        return find_latest_completed_load(self._folder(table)) is not None

    def schema(self, table: str) -> StructType:
        return self._stored(table).schema

    def read(self, table: str, partitions: Partitions = Partitions()) -> DataFrame:
        """Read a snapshot of the table or the selected partitions. Later writes do not affect the result."""
        metadata = self._stored(table)
        can_prune = partitions.paths is not None and metadata.partition_by == list(
            partitions.columns
        )
        locations = [
            location
            for path, location in metadata.folders.items()
            if not can_prune or path in partitions.paths
        ]
        if not locations:
            return self.spark.createDataFrame([], metadata.schema).limit(0)
        reader = self.spark.read.schema(metadata.schema)
        if metadata.partition_by:
            reader = reader.option("basePath", str(self._folder(table)))
        df = reader.parquet(*locations)
        df = df.select(*metadata.schema.names) if metadata.partition_by else df
        return (
            df
            if can_prune or partitions.paths is None
            else df.filter(partitions.hold_row())
        )

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """Return each stored table's row count as (tabela, registros). Raises if a table is missing."""
        return union_by_name(
            self.read(table).agg(
                lit(table).alias("tabela"), count("*").alias("registros")
            )
            for table in tables
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored result."""
        self._write(table, df, Partitions(partition_by))
        return self.read(table)

    def replace_all(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and overwrite several independent tables concurrently."""

        def write_table(table: str) -> None:
            self._write(table, builders[table](), Partitions())

        run_concurrently(
            self.spark, (partial(write_table, table) for table in builders)
        )

    def replace_partitions(
        self, table: str, df: DataFrame, partitions: Partitions
    ) -> None:
        """Overwrite the given partitions with `df`.

        Other partitions are only rewritten if the table is not yet partitioned by the given columns.
        """
        if partitions.paths is not None and self._stored(table).partition_by != list(
            partitions.columns
        ):
            df = union_by_name([df, self.read(table).filter(~partitions.hold_row())])
            partitions = Partitions(partitions.columns)
        self._write(table, df, partitions)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing unpartitioned table, matching columns by name."""
        metadata = self._stored(table)
        if metadata.partition_by:
            raise ValueError(f"{table} is partitioned; replace its partitions instead")
        write_load(
            metadata.newest_load,
            union_by_name([self.read(table).limit(0), df]),
            partition_by=(),
            kept={},
        )
        self._publish(table)

    def report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Write the full report to the table `report_<name>`, log its first rows, and return the stored result."""
        stored_df = self.replace(f"report_{name}", report_df)
        if log.isEnabledFor(logging.INFO):
            first_rows = stored_df.orderBy(*stored_df.columns).take(
                _MAX_LOGGED_REPORT_ROWS
            )
            lines = (
                " | ".join(map(str, row)) for row in [stored_df.columns, *first_rows]
            )
            log.info("report_%s\n%s", name, "\n".join(lines))
        return stored_df

    def report_all(self, **reports: DataFrame) -> None:
        run_concurrently(
            self.spark, (partial(self.report, name, df) for name, df in reports.items())
        )

    def _folder(self, table: str) -> SharedPath:
        return self.build / get_layer(table) / table

    def _stored(self, table: str) -> StoredTable:
        metadata = read_table_metadata(self._folder(table))
        if metadata is None:
            raise MissingTableError(f"{table} has not been written to {self.build}")
        return metadata

    def _write(self, table: str, df: DataFrame, partitions: Partitions) -> None:
        load_by_path = {} if partitions.paths is None else self._stored(table).holders
        retained_partitions = {
            path: load
            for path, load in load_by_path.items()
            if path not in partitions.paths
        }
        load_dir = get_next_load_path(self._folder(table))
        write_load(load_dir, df, partitions.columns, retained_partitions)
        log.info("wrote %s", load_dir)
        self._publish(table, partitions.paths)

    def _publish(
        self, table: str, changed_paths: Collection[str] | None = None
    ) -> None:
        if self.catalog and get_layer(table) in LAYERS:
            self.create_layers([get_layer(table)])
            self.catalog.publish(table, self._stored(table), changed_paths)
