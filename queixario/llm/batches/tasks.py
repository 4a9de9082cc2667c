"""Apply functions to Arrow data on the executors, in chunks of a few megabytes.

Spark limits batches by row count rather than processing cost, and NumPy temporaries are many times larger than
their input. Splitting each batch into chunks keeps a worker's memory usage close to what its longest row needs.
"""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from queixario.llm.batches.arrays import find_run_offsets
from queixario.shipping import ship_package

Made = TypeVar("Made")

_CHUNK_BYTES = 2 * 2**20
_BYTES_PER_ROW = 512


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Made],
    schema: str,
    combine: Callable[[Iterator[Made]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Apply `function` to each chunk of rows. Chunks are never empty.

    If provided, `combine` merges a partition's chunk results into output batches matching `schema`.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return combine(
            function(chunk) for batch in batches for chunk in split_batch(batch)
        )

    ship_package(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def chunked_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a chunked UDF from a function that takes one Arrow array per argument and returns one of equal length."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            {str(index): column for index, column in enumerate(columns)}
        )
        return pa.concat_arrays(
            [function(*chunk.columns) for chunk in split_batch(batch)]
        )

    ship_package(spark)
    # Mark the UDF nondeterministic so Catalyst does not inline it into filters on its result and evaluate it twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(batch.num_rows, _BYTES_PER_ROW)
    for column in batch.columns:
        if column.type in (pa.string(), pa.large_string()):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    offsets = find_run_offsets(np.cumsum(row_sizes) // _CHUNK_BYTES)
    return (
        batch.slice(start, end - start) for start, end in zip(offsets[:-1], offsets[1:])
    )
