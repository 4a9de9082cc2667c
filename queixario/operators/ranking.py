"""Full rankings and top-N queries, all ordered by a metric descending with nulls last."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    isnull,
    struct,
    zeroifnull,
)

from queixario.functions.periods import to_quarter_index
from queixario.operators.joins import join_null_safe
from queixario.operators.skew import (
    SLICE_COLUMN,
    RangeSlicing,
    is_evenly_partitioned,
    get_partition_sizes,
    slice_large_groups,
    sort_task_count,
)
from queixario.session import run_concurrently


def ranking_order(metric: str, *tiebreakers: str) -> list[Column]:
    return [desc_nulls_last(metric), *map(asc_nulls_last, tiebreakers)]


def ranking_sort_key(metric: str, tiebreaker: str) -> Column:
    """Return a single ascending sort key equivalent to `ranking_order`, for `min_by` and comparisons."""
    # Unlike plain negation, -1 - x reverses the order of all 64-bit numbers without overflow.
    return struct(
        isnull(metric).alias("no_metric"),
        (-1 - col(metric)).alias("reversed_metric"),
        isnull(tiebreaker).alias("no_tie"),
        col(tiebreaker).alias("tie"),
    )


@dataclass(frozen=True)
class Ranking:
    """Definition of a rank column `name` that numbers the rows of each `within` group from 1, without gaps."""

    name: str
    within: Sequence[str]
    metric: str
    tie: str

    def row_number(self, *extra_partition_cols: str) -> Column:
        window = Window.partitionBy(*self.within, *extra_partition_cols).orderBy(
            *ranking_order(self.metric, self.tie)
        )
        return F.row_number().over(window)


def with_ranks(rows: DataFrame, *rankings: Ranking, before: str) -> DataFrame:
    """Insert exact rank columns to the left of the column `before`, without sorting a large group in one task.

    A period can hold a large part of a table, so a window per period does not scale. Large groups
    are detected by sampling and split into range slices. Each slice is ranked independently, then
    offset by the row count of the preceding slices. Full rows are still shuffled only once
    per ranking, but the sort columns are read up to three times, so pass a stored table.
    The task count scales with the table, so each task sorts about the same number of rows.
    The first ranking skips the shuffle if the input is already evenly partitioned by its groups.
    """
    partition_sizes = get_partition_sizes(rows)
    row_count = sum(partition_sizes)
    num_tasks = sort_task_count(rows.sparkSession, row_count)
    ranked_df, pending_rankings = rows, rankings
    if is_evenly_partitioned(rows, rankings[0].within, partition_sizes):
        ranked_df, pending_rankings = (
            rows.withColumn(rankings[0].name, rankings[0].row_number()),
            rankings[1:],
        )
    slicing_jobs = (
        partial(
            slice_large_groups,
            rows,
            ranking.within,
            ranking_sort_key(ranking.metric, ranking.tie),
            row_count,
        )
        for ranking in pending_rankings
    )
    for ranking, slicing in zip(
        pending_rankings, run_concurrently(rows.sparkSession, slicing_jobs), strict=True
    ):
        if slicing is None:
            ranked_df = _with_row_number(ranked_df, ranking, num_tasks)
            continue
        slice_ranked_df = _with_row_number(
            slicing.assign(ranked_df), ranking, num_tasks, SLICE_COLUMN
        )
        ranked_df = (
            join_null_safe(
                slice_ranked_df,
                broadcast(_compute_slice_offsets(rows, slicing)),
                [*ranking.within, SLICE_COLUMN],
                "left",
            )
            .withColumn(
                ranking.name, (col(ranking.name) + zeroifnull("_ahead")).cast("int")
            )
            .drop(SLICE_COLUMN, "_ahead")
        )
    insert_at = rows.columns.index(before)
    return ranked_df.select(
        *rows.columns[:insert_at],
        *(ranking.name for ranking in rankings),
        *rows.columns[insert_at:]
    )


def _with_row_number(
    rows: DataFrame, ranking: Ranking, num_tasks: int, *extra_partition_cols: str
) -> DataFrame:
    partitioned_df = (
        rows.repartition(num_tasks, *ranking.within, *extra_partition_cols)
        if num_tasks > 1
        else rows
    )
    return partitioned_df.withColumn(
        ranking.name, ranking.row_number(*extra_partition_cols)
    )


def _compute_slice_offsets(rows: DataFrame, slicing: RangeSlicing) -> DataFrame:
    """Count the rows preceding each slice of a large group. The result has at most two rows per slice boundary."""
    slice_sizes = (
        slicing.assign(rows, large_groups_only=True)
        .groupBy(*slicing.within, SLICE_COLUMN)
        .count()
    )
    preceding_window = (
        Window.partitionBy(*slicing.within)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slice_sizes.select(
        *slicing.within,
        SLICE_COLUMN,
        F.sum("count").over(preceding_window).alias("_ahead")
    )


def top_n_per_group(rows: DataFrame, ranking: Ranking, n: int) -> DataFrame:
    """Return the top `n` rows of each group. Spark also applies the limit before the shuffle."""
    return rows.withColumn(ranking.name, ranking.row_number()).filter(
        col(ranking.name) <= n
    )


def top_n_overall(
    rows: DataFrame, order_by: Sequence[Column], n: int, rank_col: str = "posicao"
) -> DataFrame:
    """Return the top `n` rows overall, with the rank as the first column. Each task emits only its local top `n`."""
    top_df = rows.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def in_latest_quarter(
    rows: DataFrame,
    column: str = "trimestre",
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Filter to the latest calendar quarter in the data. The result is empty if there is none.

    If `year` is given, ignore quarters after the end of that year, or after its given `quarter`.
    """
    if quarter is not None and (year is None or not 1 <= quarter <= 4):
        raise ValueError("A quarter is a number from 1 to 4, and needs a year")
    quarter_index = to_quarter_index(column)
    eligible_df = (
        rows if year is None else rows.filter(quarter_index < 4 * year + (quarter or 4))
    )
    return rows.filter(quarter_index == eligible_df.agg(F.max(quarter_index)).scalar())
