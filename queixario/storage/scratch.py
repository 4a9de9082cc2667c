"""Intermediate results. Those that truncate lineage are stored in `spark.checkpoint.dir` to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from queixario.storage.folders import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> SharedPath:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="queixario-"))
    return SharedPath(spark, configured_dir or sc.getCheckpointDir())


def generate_scratch_path(spark: SparkSession, purpose: str) -> SharedPath:
    return get_checkpoint_dir(spark) / f"queixario-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage. Best for narrow DataFrames that are read in full."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialised(rows: DataFrame) -> DataFrame:
    """Truncate lineage like `checkpoint_rows`, but use Parquet to enable size statistics and column pruning."""
    return _materialize_to_parquet(
        rows, generate_scratch_path(rows.sparkSession, "table")
    )


@contextmanager
def staged(rows: DataFrame, partition_by: str) -> Iterator[DataFrame]:
    """Stage a partitioned copy for steps that each read one partition. The copy is deleted on exit."""
    with Scratch(rows.sparkSession) as scratch:
        yield scratch.store(rows, partition_by)


class Scratch:
    """Context manager that stores a job's intermediate tables in a temporary directory, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = generate_scratch_path(spark, "steps")
        self._tables: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        self._tables.append(
            _materialize_to_parquet(
                rows, self._folder / str(len(self._tables)), *partition_by
            )
        )
        return self._tables[-1]

    def release(self, stored_df: DataFrame) -> None:
        """Delete a table returned by `store` without waiting for the context to exit."""
        (self._folder / str(self._tables.index(stored_df))).remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection.

    A job with many materialized steps then only needs disk space for its largest step, not all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _materialize_to_parquet(
    rows: DataFrame, output_dir: SharedPath, *partition_by: str
) -> DataFrame:
    # A row can contain an entire file, so the writer must check the page size starting from the first row.
    rows.write.option("parquet.page.size.row.check.min", 1).partitionBy(
        *partition_by
    ).parquet(str(output_dir))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(output_dir))
