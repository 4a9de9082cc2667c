"""Deduplication by business key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, monotonically_increasing_id

from queixario.operators.skew import build_hot_key_filter, sort_task_count
from queixario.sources.lineage import latest_first_order


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column], row_count: int = 0
) -> DataFrame:
    """Return the first row per key in the given order, treating null key values as equal.

    Spark applies the group limit on both sides of the shuffle, so each map task emits one row per key
    however many duplicates it has. List the highest-cardinality key column first to speed up sort comparisons.

    The map-side limit makes each task sort its entire input. For a stored table, pass its `row_count` or an
    upper bound: large inputs are then repartitioned first and sorted only in partitions of bounded size.
    """
    num_tasks = sort_task_count(df.sparkSession, row_count)
    if num_tasks > 1:
        df = _repartition_for_dedup(
            df, key, order_by, num_tasks, math.ceil(row_count / num_tasks)
        )
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def keep_latest(df: DataFrame, key: Sequence[str], row_count: int = 0) -> DataFrame:
    """Return the most recently loaded row per key, breaking ties by lineage."""
    return keep_first(df, key, latest_first_order(df), row_count)


def _repartition_for_dedup(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    num_tasks: int,
    rows_per_task: int,
) -> DataFrame:
    """Co-locate each key in partitions of about `rows_per_task` rows, possibly dropping some duplicates early.

    Partitioning by the first key column compresses best, and is used unless a hot value would fill a task. The rows
    of a hot value may all share one key, so they are first deduplicated in chunks of `rows_per_task` rows.
    """
    is_hot = build_hot_key_filter(df, key[0], rows_per_task)
    if is_hot is None:
        return df.repartition(num_tasks, key[0])
    hot_df = df.filter(is_hot).withColumn(
        "_run", floor(monotonically_increasing_id() / rows_per_task)
    )
    pre_deduped_df = keep_first(
        hot_df.repartition(num_tasks, *key, "_run"), [*key, "_run"], order_by
    ).drop("_run")
    return df.filter(~is_hot).union(pre_deduped_df).repartition(num_tasks, *key)
