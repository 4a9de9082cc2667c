"""DataFrame helpers for computing expensive columns, exploding large arrays and unioning different schemas."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    greatest,
    inline_outer,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    transform,
)

from queixario.operators.joins import row_hash

ITEMS_PER_BLOCK = 1000
LARGE_ROW_BYTES = 256 * 2**10


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct once per row.

    Catalyst inlines a projected expression into every filter that uses it, which would reparse a
    whole file for each condition. It does not inline the output of a generator.
    """
    return df.select("*", inline_outer(array(struct)))


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn` for a new column, but evaluated once per row regardless of downstream operations."""
    return with_struct_fields(df, F.struct(value.alias(name)))


def explode_evenly(
    df: DataFrame, array_col: str, position_col: str, size_col: str
) -> DataFrame:
    """Explode `array_col` into one row per element, with its 1-based position in `position_col`.

    `size_col` holds the size in bytes of the payload that the array is parsed from, and is dropped. Small rows
    are exploded without a shuffle. Arrays in large rows are split into blocks and repartitioned first, so one
    huge file or response is not processed entirely by the task that read it. Filtering on size lets Spark
    separate the two cases before parsing, so each row is parsed once.
    """
    is_large = col(size_col) > LARGE_ROW_BYTES
    other_cols = [name for name in df.columns if name not in (array_col, size_col)]
    small_df = df.filter(~is_large).select(
        *other_cols, lit(0).alias("_block"), col(array_col).alias("_items")
    )
    block_starts = sequence(
        lit(1), greatest(array_size(array_col), lit(1)), lit(ITEMS_PER_BLOCK)
    )
    blocks = transform(
        block_starts, lambda start: F.slice(array_col, start, ITEMS_PER_BLOCK)
    )
    blocks_df = df.filter(is_large).select(
        *other_cols, posexplode_outer(blocks).alias("_block", "_items")
    )
    return (
        small_df.union(
            blocks_df.repartition(row_hash(df.select(*other_cols)), "_block")
        )
        .select(*other_cols, "_block", posexplode("_items").alias("_offset", array_col))
        .withColumn(position_col, col("_block") * ITEMS_PER_BLOCK + col("_offset") + 1)
        .drop("_block", "_offset")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
