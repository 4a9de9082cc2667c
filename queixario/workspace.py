"""Input and output locations for a job."""

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, length, xxhash64

from queixario.operators.cleaning import CleanTable
from queixario.operators.columns import union_by_name
from queixario.sources import drop, folder
from queixario.sources.landing import read_table
from queixario.storage.folders import SharedPath
from queixario.storage.scratch import cached
from queixario.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class Workspace:
    """Provide access to a landing folder and, optionally, a warehouse and a drop folder.

    Bronze and silver tables are read from the warehouse when available. Missing tables are derived
    from earlier loads in the landing folder, so every job can also run standalone.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse: Warehouse | None = None,
        drop_folder: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.drop_folder = drop_folder
        self._given = warehouse

    @cached_property
    def warehouse(self) -> Warehouse:
        """The configured warehouse, or a scratch warehouse if none was provided."""
        return self._given or Warehouse.scratch(self.spark)

    def landed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def classified_files(self) -> DataFrame:
        """Classify the CSV files under the drop folder, or in the `site_files` landing table if no folder is set."""
        return (
            drop.classify_listing(self._listing)
            if self.drop_folder
            else drop.classify(self.landed("site_files"))
        )

    def file_sizes(self, suffix: str) -> DataFrame:
        """Return the `path` and size (`tamanho`) of the input files whose name ends with `suffix`."""
        size_col = length("content").cast("bigint").alias("tamanho")
        files_df = (
            self._listing
            if self.drop_folder
            else self.landed("site_files").select("path", size_col)
        )
        return files_df.filter(col("path").endswith(suffix)).select("path", "tamanho")

    def file_contents(self, suffix: str) -> DataFrame:
        """Return the `path` and `content` of the input files whose name ends with `suffix`."""
        files_df = (
            self._listing if self.drop_folder else self.landed("site_files")
        ).filter(col("path").endswith(suffix))
        return (
            folder.with_content(folder.as_single_splits(files_df))
            if self.drop_folder
            else files_df
        ).select("path", "content")

    def input_state(self, *tables: str) -> tuple:
        """Return a fingerprint of the file paths, sizes and modification times of the given landing tables."""
        paths = [
            f"{self.data_dir}/{name}.parquet"
            for name in tables
            if name != "site_files" or not self.drop_folder
        ]
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        listings = [
            reader.load(path).drop("content")
            for path in paths
            if SharedPath(self.spark, path).exists()
        ]
        listings += [self._listing] if self.drop_folder else []
        hash_dfs = (
            files_df.select(xxhash64(*files_df.columns).alias("hash"))
            for files_df in listings
        )
        return (
            tuple(union_by_name(hash_dfs).agg(count("*"), bit_xor("hash")).first())
            if listings
            else ()
        )

    def raw(self, table: CleanTable) -> DataFrame:
        return (
            self.warehouse.read(table.bronze_name)
            if self._stores(table.bronze_name)
            else self.landed(table.source)
        )

    def clean(
        self, table: CleanTable, only: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the cleaned rows. If the table is not stored, column pruning limits cleaning to the columns used.

        `only` filters rows by key, so it can be applied before deduplication.
        """
        if self._stores(table.name):
            return only(table.shown(self.warehouse.read(table.name)))
        raw_df = self.raw(table)
        return table.current(only(table.typed(raw_df)), raw_df.count())

    def most_rows(self, table: CleanTable) -> int:
        """Return an upper bound on the cleaned row count without running the cleaning step."""
        return (
            self.warehouse.read(table.name)
            if self._stores(table.name)
            else self.raw(table)
        ).count()

    def held(self, table: CleanTable) -> AbstractContextManager[DataFrame]:
        """Return a context manager for reusing the cleaned rows, caching them unless the table is stored."""
        return (
            nullcontext(self.clean(table))
            if self._stores(table.name)
            else cached(self.clean(table))
        )

    @cached_property
    def _listing(self) -> DataFrame:
        return folder.list_files(self.spark, self.drop_folder)

    def _stores(self, table_name: str) -> bool:
        if self._given is None:
            return False
        table_exists = self._given.exists(table_name)
        if not table_exists:
            log.info(
                "%s is not in the warehouse; deriving it from the layer or the loads before it",
                table_name,
            )
        return table_exists
