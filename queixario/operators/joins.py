"""Null-safe, skew-tolerant joins on business keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from queixario import settings

SALT_COLUMN = "_salt"

_BYTES_PER_VALUE = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of the join key columns."""
    prefix = "_right_"
    while any(name.lower().startswith(prefix) for name in left.columns):
        prefix = f"_{prefix}"
    right_aliases = {name: prefix + name for name in key}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_null_safe`, for a many-to-one join against a lookup table with unique keys.

    The lookup should be a stored table: its size is estimated first, and it is broadcast if small. Otherwise
    both sides are shuffled once, and adaptive query execution splits only the skewed partitions.
    """
    can_broadcast = _estimate_size_bytes(lookup_df) <= settings.MAX_BROADCAST_BYTES.get(
        df.sparkSession
    )
    return join_null_safe(
        df, broadcast(lookup_df) if can_broadcast else lookup_df.hint("merge"), key, how
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys_df` and rows that definitely do not.

    As in a Bloom filter, each key is hashed to one bit of a bounded broadcast bitmap. False positives increase
    with the number of keys, so confirm the possible matches with a join. Key types must match on both sides.
    """
    num_words = max(
        settings.MAX_BROADCAST_BYTES.get(df.sparkSession) // (2 * _BYTES_PER_VALUE), 1
    )
    word_index = pmod(xxhash64(*key), num_words)
    bit_index = pmod(F.hash(*key), 64)
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index)).alias(
            "_bits"
        )
    )
    joined_df = df.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    may_match = getbit(zeroifnull("_bits"), bit_index) == 1
    return joined_df.filter(may_match).drop(*bitmap_df.columns), joined_df.filter(
        ~may_match
    ).drop(*bitmap_df.columns)


def row_hash(df: DataFrame) -> Column:
    """Return a hash that distributes rows evenly and, unlike a random number, is stable across task retries."""
    return xxhash64(
        *(
            name
            for name, data_type in df.dtypes
            if not data_type.startswith(("binary", "map"))
        )
    )


def with_salt(df: DataFrame, num_salts: int) -> DataFrame:
    return df.withColumn(SALT_COLUMN, pmod(row_hash(df), num_salts))


def _estimate_size_bytes(df: DataFrame) -> int:
    row_size = octet_length(to_json(struct("*"))) + _BYTES_PER_VALUE * len(df.columns)
    return df.agg(F.sum(row_size)).first()[0] or 0
