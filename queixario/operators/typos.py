"""An exact similarity join for strings within edit distance 1, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    equal_null,
    explode,
    greatest,
    inline_outer,
    lit,
    overlay,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

SECTION_LENGTH = 256


def find_pairs_within_one_edit(
    left: DataFrame, right: DataFrame, section_length: int = SECTION_LENGTH
) -> DataFrame:
    """Return all pairs that differ by at most one insertion, deletion or substitution, with their `distance`.

    Each side must be a single column of distinct non-empty strings, and the two column names must differ.

    Two such strings become equal when one character is deleted from one of them, or from the same
    position in both, so the sides are joined on their single-deletion variants. Strings that merely share a
    long prefix are never compared, and each (variant, position) matches at most one string per letter of
    the alphabet. Variants are shuffled as hashes, and candidates are verified against the original strings.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    left_position = col("_left_place")
    right_position = col("_right_place")
    candidate_pairs = (
        _build_deletion_variants(left, "_left", section_length)
        .join(_build_deletion_variants(right, "_right", section_length), "_variant")
        .filter(
            (left_position == right_position)
            | (left_position == 0)
            | (right_position == 0)
        )
        .select("_left", "_right")
        .distinct()
    )
    return (
        candidate_pairs.join(left, col("_left") == xxhash64(left_col))
        .join(right, col("_right") == xxhash64(right_col))
        .filter(_is_within_one_edit(col(left_col), col(right_col)))
        .select(
            left_col,
            right_col,
            (col(left_col) != col(right_col)).cast("int").alias("distance"),
        )
    )


def _is_within_one_edit(left: Column, right: Column) -> Column:
    """Check that the suffixes after the first mismatch are equal. Unlike `levenshtein`, this takes linear time."""
    first_mismatch = array_position(
        zip_with(split(left, ""), split(right, ""), equal_null), False
    )
    suffix_length = (greatest(F.length(left), F.length(right)) - first_mismatch).cast(
        "int"
    )
    return (F.abs(F.length(left) - F.length(right)) <= 1) & (
        F.right(left, suffix_length) == F.right(right, suffix_length)
    )


def _build_deletion_variants(
    df: DataFrame, side: str, section_length: int
) -> DataFrame:
    """Hash each section of each string unchanged (position 0) and with one character deleted at each 1-based position."""
    text = col(df.columns[0])
    section = col("section")
    position = col("place")
    variant = when(position == 0, section).otherwise(
        overlay(section, lit(""), position, 1)
    )
    return (
        df.select(
            xxhash64(text).alias(side),
            _split_into_sections(text, section_length).alias("sections"),
        )
        .select(side, inline_outer("sections"))
        .withColumn("place", explode(sequence(lit(0), F.length(section))))
        .select(
            side,
            position.alias(f"{side}_place"),
            xxhash64("surroundings", variant).alias("_variant"),
        )
    )


def _split_into_sections(text: Column, section_length: int) -> Column:
    """Split a string into sections, each with a hash of the prefix and suffix around it.

    An edit affects only one section, so a long string need not be copied in full for every variant. The
    string is split both for its own length and for that length minus one, to align with a shorter match. A
    typical name is a single section either way.
    """

    def split_for_length(length: Column) -> Column:
        def build_section(prefix_length: Column) -> Column:
            suffix_length = greatest(length - prefix_length - section_length, lit(0))
            return struct(
                xxhash64(
                    F.left(text, prefix_length), F.right(text, suffix_length)
                ).alias("surroundings"),
                substr(
                    text,
                    prefix_length + 1,
                    F.length(text) - prefix_length - suffix_length,
                ).alias("section"),
            )

        return transform(
            sequence(lit(0), greatest(length - 1, lit(0)), lit(section_length)),
            build_section,
        )

    return array_union(
        split_for_length(F.length(text)), split_for_length(F.length(text) - 1)
    )
