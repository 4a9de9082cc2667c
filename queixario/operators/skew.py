"""Skew handling: split groups that are too large for one task by salting or into range slices."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from queixario import settings
from queixario.operators.columns import with_computed_column
from queixario.operators.joins import SALT_COLUMN, join_null_safe, with_salt

SLICE_COLUMN = "_slice"

_SLICES_PER_PARTITION = 3
_SAMPLES_PER_SLICE = 50
_MAX_PARTS_PER_TASK = 4


def sort_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to sort `row_count` rows with bounded memory per task.

    Prefers giving each task a few chunks over exceeding the bypass merge threshold, above which map tasks must buffer.
    """
    num_chunks = math.ceil(row_count / settings.ROWS_PER_SORT.get(spark))
    if num_chunks <= 1:
        return 1
    bypass_merge_tasks = min(num_chunks, settings.BYPASS_MERGE_THRESHOLD.get(spark))
    return max(
        bypass_merge_tasks,
        math.ceil(num_chunks / _MAX_PARTS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_aggregation(
    rows: DataFrame, column: str, row_count: int | None = None
) -> DataFrame:
    """Repartition by a high-cardinality column ahead of an aggregation whose grouping keys include it.

    By default, one task holds all groups of an input split, and a fixed fraction of all groups after the shuffle.
    This triggers a count; if the input is not a stored table, pass its `row_count` or an upper bound instead.
    """
    num_tasks = sort_task_count(
        rows.sparkSession, rows.count() if row_count is None else row_count
    )
    return rows.repartition(num_tasks, column) if num_tasks > 1 else rows


def max_rows_per_slice(spark: SparkSession, row_count: int) -> int:
    """Return the maximum rows of one group that a task should get: a fraction of the average partition size."""
    num_slices = _SLICES_PER_PARTITION * max(
        settings.SHUFFLE_PARTITIONS.get(spark), sort_task_count(spark, row_count)
    )
    return max(settings.MIN_SLICE_ROWS.get(spark), math.ceil(row_count / num_slices))


def get_partition_sizes(rows: DataFrame) -> list[int]:
    return [size for _, size in rows.groupBy(spark_partition_id()).count().collect()]


def is_evenly_partitioned(
    rows: DataFrame, within: Sequence[str], partition_sizes: Sequence[int]
) -> bool:
    """Return whether stored rows with these `partition_sizes` are already hash-partitioned by `within` without skew.

    Each group must be in one partition, and no partition may exceed the average rows per task by more than one slice.
    """
    spark = rows.sparkSession
    row_count = sum(partition_sizes)
    num_tasks = sort_task_count(spark, row_count)
    if num_tasks == 1 or max(
        partition_sizes
    ) > row_count / num_tasks + max_rows_per_slice(spark, row_count):
        return False
    partitioning = (
        rows.select("*")._jdf.queryExecution().sparkPlan().outputPartitioning()
    )
    if partitioning.getClass().getSimpleName() != "HashPartitioning":
        return False
    partition_keys = partitioning.expressions()
    return all(
        partition_keys.apply(i).sql() in within for i in range(partition_keys.size())
    )


def build_hot_key_filter(rows: DataFrame, column: str, min_rows: int) -> Column | None:
    """Return a predicate for values estimated by sampling to have at least `min_rows` rows, or None if there are none."""
    min_samples = min(_SAMPLES_PER_SLICE, min_rows)
    key_hash = xxhash64(column)
    sample_counts = (
        rows.sample(min_samples / min_rows, seed=0)
        .groupBy(key_hash.alias("value"))
        .count()
    )
    hot_hashes = [
        row.value for row in sample_counts.filter(col("count") >= min_samples).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def with_group_totals(
    rows: DataFrame,
    key: Sequence[str],
    aggregations: Mapping[str, tuple[Callable[[str], Column], str]],
    row_count: int,
) -> DataFrame:
    """Add group-level aggregates to each of `row_count` distinct rows, as a window function would.

    `aggregations` maps an output column to (aggregate function, input column). The function must be able
    to combine its own partial results, as min, max and sum can. Each group is salted, so only its partial
    aggregates are combined in one task. The results are joined back on the key and salt.
    """
    window = Window.partitionBy(*key)
    num_salts = math.ceil(row_count / max_rows_per_slice(rows.sparkSession, row_count))
    if num_salts <= 1:
        return rows.withColumns(
            {
                name: agg_fn(column).over(window)
                for name, (agg_fn, column) in aggregations.items()
            }
        )
    salted_df = with_salt(rows, num_salts)
    agg_df = salted_df.groupBy(*key, SALT_COLUMN).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    agg_df = agg_df.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregations.items()}
    )
    return join_null_safe(salted_df, agg_df, [*key, SALT_COLUMN]).drop(SALT_COLUMN)


@dataclass(frozen=True)
class RangeSlicing:
    """Boundaries that split each large group into consecutive ranges of a sort key.

    There are about three boundaries per shuffle partition in total, regardless of table size,
    which makes them safe to broadcast.
    """

    within: Sequence[str]
    position: Column
    cuts: DataFrame
    most_cuts: int

    def assign(self, rows: DataFrame, large_groups_only: bool = False) -> DataFrame:
        """Add `SLICE_COLUMN` by binary search over the boundaries. Groups without boundaries get slice 0."""
        how = "inner" if large_groups_only else "left"
        rows = join_null_safe(rows, broadcast(self.cuts), self.within, how)
        rows = rows.withColumns({"_position": self.position, "_passed": lit(0)})
        slice_index = col("_passed")
        for power in reversed(range(self.most_cuts.bit_length())):
            candidate_index = slice_index + 2**power
            is_past_boundary = get("_cuts", candidate_index - 1) < col("_position")
            rows = rows.withColumn(
                "_passed",
                when(is_past_boundary, candidate_index).otherwise(slice_index),
            )
        # For a join on a plain column, Catalyst would inline all steps into one exponentially large expression.
        return with_computed_column(
            rows.drop("_cuts", "_position"), SLICE_COLUMN, slice_index
        ).drop("_passed")


def slice_large_groups(
    rows: DataFrame, within: Sequence[str], position: Column, row_count: int
) -> RangeSlicing | None:
    """Compute slice boundaries from a sample, or return None if every group fits in one task.

    `position` is a non-null ascending sort key. Sampling only affects how balanced the
    slices are; every row falls in exactly one.
    """
    spark = rows.sparkSession
    rows_per_slice = max_rows_per_slice(spark, row_count)
    if row_count <= rows_per_slice:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy("_position"))
    boundaries = (
        rows.sample(samples_per_slice / rows_per_slice, seed=0)
        .select(*within, position.alias("_position"))
        .withColumn("_place", row_number)
        .filter(col("_place") % samples_per_slice == 0)
        .groupBy(*within)
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
        .toArrow()
    )
    if boundaries.num_rows == 0:
        return None
    max_boundaries = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
    return RangeSlicing(
        within, position, spark.createDataFrame(boundaries), max_boundaries
    )
