"""Pack small records into binary rows for efficient shuffling.

A job with one record per word would spend most of its time and disk space on Spark's per-row overhead.
Instead, each task sends one packed row to each bucket, with one binary value per record field.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from queixario.llm.batches.arrays import (
    from_binary_array,
    group_indices,
    to_binary_array,
)
from queixario.shipping import ship_package

Records = dict[str, np.ndarray]

# Target number of records per bucket, used to choose the bucket count.
RECORDS_PER_BUCKET = 500_000
_BUCKETS_PER_TASK = 4


def bucket_count(records: float) -> int:
    return int(records // RECORDS_PER_BUCKET) + 1


def take(records: Records, indexer: np.ndarray) -> Records:
    return {name: values[indexer] for name, values in records.items()}


def concatenate(*parts: Records) -> Records:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


class RecordCodec:
    """Packs and unpacks records of a fixed schema, defined by one NumPy dtype per field."""

    def __init__(self, **fields: DTypeLike):
        self.fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self.schema = ", ".join(["bucket int", *(f"{name} binary" for name in fields)])

    def empty(self) -> Records:
        return {name: np.empty(0, dtype) for name, dtype in self.fields.items()}

    def pack(self, records: Records, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per bucket, matching `self.schema`."""
        order, offsets = group_indices(bucket_ids)
        columns = {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32)}
        for name, dtype in self.fields.items():
            columns[name] = to_binary_array(
                records[name].take(order, axis=0).astype(dtype.base, copy=False),
                offsets,
            )
        return pa.record_batch(columns)

    def reduce(
        self,
        df: DataFrame,
        num_buckets: int,
        function: Callable[[int, Iterator[Records]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle packed rows by bucket and call `function` with each bucket's id and records.

        Records arrive in chunks of bounded size. A function that aggregates them incrementally needs
        memory only for the distinct keys in its bucket, regardless of key skew.
        """

        def reduce_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from function(key[0].as_py(), self._lots(batches))

        ship_package(df.sparkSession)
        # Hash partitioning on bucket id would skew some partitions to several times the average size.
        num_partitions = max(
            min(num_buckets, df.sparkSession.sparkContext.defaultParallelism),
            num_buckets // _BUCKETS_PER_TASK,
        )
        return (
            df.repartitionById(num_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(reduce_bucket, schema)
        )

    def _lots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        target_bytes = RECORDS_PER_BUCKET * sum(
            dtype.itemsize for dtype in self.fields.values()
        )
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(
                {
                    name: from_binary_array(batch[name], dtype)
                    for name, dtype in self.fields.items()
                }
            )
            buffered_bytes += batch.nbytes
            if buffered_bytes >= target_bytes:
                yield concatenate(*buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield concatenate(*buffer)
