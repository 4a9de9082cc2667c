"""Session tuning settings that affect how work is distributed but never change results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
# Above this many shuffle partitions, each map task buffers its output in memory.
BYPASS_MERGE_THRESHOLD = Setting("spark.shuffle.sort.bypassMergeThreshold", 200)
# Groups up to this many rows are not worth splitting.
MIN_SLICE_ROWS = Setting("spark.queixario.minSliceRows", 10_000)
# Target rows per partition when sorting or grouping a larger table, even with few shuffle partitions configured.
ROWS_PER_SORT = Setting("spark.queixario.rowsPerSort", 250_000)
# Lookup tables up to this size are broadcast.
MAX_BROADCAST_BYTES = Setting("spark.queixario.maxBroadcastBytes", 16 * 2**20)
# Input size limit for one streaming micro-batch.
BYTES_PER_BATCH = Setting("spark.queixario.bytesPerBatch", 256 * 2**30)
# Approximate split size for reading CSV files in a drop folder.
BYTES_PER_SPLIT = Setting("spark.queixario.bytesPerPiece", 8 * 2**20)
