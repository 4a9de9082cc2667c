"""A lookup table from 64-bit hashes to numeric rows, aggregated by Spark and memory-mapped by its workers.

The table is sharded by hash. Spark writes each shard to the shared folder as a single file with four arrays:

- `rows`: the distinct value rows. Counts are highly repetitive, so this dictionary is small.
- `directory`: the start offset of each bucket of keys sharing a bit prefix; a bucket holds about eight keys.
- `suffixes`: the low 32 bits of each key, in key order, followed by padding.
- `codes`: each key's index into `rows`.

This takes about six bytes per key. The false positive rate is about five per 10^9 lookups.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from queixario.llm.batches.arrays import (
    GOLDEN_GAMMA,
    group_indices,
    matrix_to_list_array,
    mix64,
    iter_rows,
    find_run_offsets,
)
from queixario.llm.batches.parcels import RecordCodec, Records
from queixario.storage.folders import SharedPath

# An array of hashes and a matrix with one row of values per hash.
Entries = tuple[np.ndarray, np.ndarray]

# Within a shard, the key is the hash's high 16 bits followed by its low 32 bits.
_KEY_BITS = 48
_KEYS_PER_PATTERN = 8
# A task's partial sums have fewer keys than a text chunk has words, so merging them does not raise peak memory.
_MOST_HELD_KEYS = 250_000
_MAX_OPEN_SHARDS = 4096
_LOCAL_FS_SCHEME = "file:"


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table stored in `folder`, an absolute path with a scheme whose basename must be unique in the application.

    On a mounted file system, workers memory-map the shards in place. On any other, such as HDFS or an
    object store, Spark first copies them to each executor, including executors added later.
    """

    folder: str
    shards: int
    width: int

    @property
    def parcels(self) -> RecordCodec:
        return RecordCodec(start="u2", ending="u4", numbers=("f8", (self.width,)))

    def pack(self, batches: Iterator[Entries]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate one task's batches by hash, and pack the partial sums by destination shard."""
        return starmap(self._addressed, _iter_partial_sums(batches))

    def write(
        self, packed_df: DataFrame, round_fn: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        """Sum the output of `pack`, apply `round_fn` and write the shards. Spark commits them, so retries are safe."""

        def build_shard_file(
            shard: int, batches: Iterator[Records]
        ) -> Iterator[pa.RecordBatch]:
            keys = np.empty(0, np.uint64)
            sums = np.empty((0, self.width))
            for batch in batches:
                batch_keys = (batch["start"].astype(np.uint64) << 32) | batch["ending"]
                keys, sums = _sum_by_key(
                    np.concatenate([keys, batch_keys]),
                    np.concatenate([sums, batch["numbers"]]),
                )
            yield pa.record_batch(
                {"shard": [shard], "content": [_Shard.encode(keys, round_fn(sums))]}
            )

        files = self.parcels.reduce(
            packed_df, self.shards, build_shard_file, "shard long, content binary"
        )
        # The text format writes each value's bytes unchanged, so the arrays can be memory-mapped in place.
        files = files.withColumn("content", col("content").cast("string"))
        files.write.partitionBy("shard").text(self.folder, compression="none")
        if not self.folder.startswith(_LOCAL_FS_SCHEME):
            uri = (
                SharedPath(packed_df.sparkSession, self.folder)
                .hadoop_path.toUri()
                .toString()
            )
            packed_df.sparkSession.sparkContext.addFile(uri, recursive=True)

    def distinct_rows(self, spark: SparkSession) -> DataFrame:
        """Return each shard's distinct value rows (`numbers`) and the number of keys that map to each (`keys`)."""

        def count_keys_per_row(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in filter(None, map(self._open, batch["id"].to_pylist())):
                    yield pa.record_batch(
                        {
                            "numbers": matrix_to_list_array(shard.rows),
                            "keys": np.bincount(shard.codes),
                        }
                    )

        return spark.range(self.shards).mapInArrow(
            count_keys_per_row, "numbers array<double>, keys long"
        )

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a worker-side function that looks up rows by hash, with zeros for missing hashes."""
        open_shard = lru_cache(_MAX_OPEN_SHARDS)(self._open)

        def look_up(hashes: np.ndarray) -> np.ndarray:
            shard_ids = self._shard(hashes)
            order, offsets = group_indices(shard_ids)
            rows = np.zeros((len(hashes), self.width))
            for query_indices, query_hashes in zip(
                iter_rows(order, offsets), iter_rows(hashes[order], offsets)
            ):
                if shard := open_shard(int(shard_ids[query_indices[0]])):
                    matched_indices, matched_rows = shard.find(query_hashes)
                    rows[query_indices[matched_indices]] = matched_rows
            return rows

        return look_up

    def _addressed(self, hashes: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        # Sort to bring identical value rows together, as they then compress very well in the shuffle.
        order = np.argsort(sum(numbers.T))
        hashes = hashes[order]
        numbers = numbers.take(order, axis=0)
        records = {
            "start": (hashes >> 48).astype(np.uint16),
            "ending": hashes.astype(np.uint32),
            "numbers": numbers,
        }
        return self.parcels.pack(records, self._shard(hashes))

    def _open(self, shard: int) -> "_Shard | None":
        """Memory-map a shard. Return None for an empty shard, which has no file; raise if the table is missing."""
        is_mounted = self.folder.startswith(_LOCAL_FS_SCHEME)
        folder = (
            self.folder.removeprefix(_LOCAL_FS_SCHEME)
            if is_mounted
            else SparkFiles.get(Path(self.folder).name)
        )
        path = next(
            (Path(folder).resolve(strict=True) / f"shard={shard}").glob("part-*"), None
        )
        if path is None:
            return None
        with pa.memory_map(str(path)) as file:
            return _Shard(file.read_buffer(), self.width)

    def _shard(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes * GOLDEN_GAMMA >> 32) * np.uint64(self.shards)) >> 32


class _Shard:
    def __init__(self, content: pa.Buffer, width: int):
        offset = 0

        def read_array(dtype: type, count: int) -> np.ndarray:
            nonlocal offset
            array = np.frombuffer(content, dtype, count, offset)
            offset += array.nbytes
            return array

        num_keys, num_rows, self.bits, self.longest_run = read_array(
            np.int64, 4
        ).tolist()
        self.rows = read_array(np.float64, num_rows * width).reshape(num_rows, width)
        self.directory = read_array(np.int32, 2**self.bits + 1)
        self.endings_from = sliding_window_view(
            read_array(np.uint32, num_keys + self.longest_run), self.longest_run
        )
        self.codes = read_array(np.min_scalar_type(num_rows), num_keys)

    @staticmethod
    def encode(keys: np.ndarray, numbers: np.ndarray) -> bytes:
        """Serialise ascending keys and their value rows to the shard file format."""
        row_hashes = np.zeros(len(keys), np.uint64)
        for column in numbers.view(np.uint64).T:
            row_hashes = mix64(row_hashes ^ column)
        distinct_hashes = np.unique(row_hashes)
        codes = np.searchsorted(distinct_hashes, row_hashes)
        rows = np.empty((len(distinct_hashes), numbers.shape[1]))
        rows[codes] = numbers

        prefix_bits = min((len(keys) // _KEYS_PER_PATTERN).bit_length(), _KEY_BITS - 32)
        directory = np.searchsorted(
            keys >> (_KEY_BITS - prefix_bits),
            np.arange(2**prefix_bits + 1, dtype=np.uint64),
        )
        max_bucket_size = np.diff(directory).max()
        header = np.array(
            [len(keys), len(rows), prefix_bits, max_bucket_size], np.int64
        )
        suffixes = np.pad(keys.astype(np.uint32), (0, max_bucket_size))
        arrays = (
            header,
            rows,
            directory.astype(np.int32),
            suffixes,
            codes.astype(np.min_scalar_type(len(rows))),
        )
        return b"".join(array.tobytes() for array in arrays)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in this shard, and their value rows.

        Every lookup scans as many suffixes as the largest bucket holds, which is faster than stopping early.
        """
        starts = self.directory[(hashes >> 48 >> (16 - self.bits)).view(np.int64)]
        (hits,) = (
            (self.endings_from[starts] == hashes.astype(np.uint32)[:, None])
            .ravel()
            .nonzero()
        )
        query_indices = hits // self.longest_run
        entry_indices = starts[query_indices] + hits - query_indices * self.longest_run
        return query_indices, self.rows.take(self.codes[entry_indices], axis=0)


def _iter_partial_sums(batches: Iterator[Entries]) -> Iterator[Entries]:
    """Sum consecutive batches by key, flushing when another batch as large as the last could overflow the buffer."""
    buffer = None
    for keys, sums in starmap(_sum_by_key, batches):
        flush_threshold = _MOST_HELD_KEYS - len(keys)
        if buffer:
            keys, sums = _sum_by_key(
                np.concatenate([buffer[0], keys]), np.concatenate([buffer[1], sums])
            )
        buffer = (keys, sums) if len(keys) <= flush_threshold else None
        if not buffer:
            yield keys, sums
            del keys, sums
    if buffer:
        yield buffer


def _sum_by_key(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    sums = np.column_stack(
        [np.bincount(group_ids, column) for column in numbers.T]
    ).astype(float, copy=False)
    return keys[order[offsets[:-1]]], sums
