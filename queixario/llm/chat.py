"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    isnull,
    lit,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from queixario.operators.joins import join_lookup, join_null_safe
from queixario.storage.scratch import materialised

_PART_COLUMNS = ["conv_id", "part", "n_parts"]
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a message: `opening`, role, `body`, texts separated by `joiner`, then `closing`.

    A delimiter or `reserved` string inside a role or text is escaped by inserting a backslash after its first
    character, and literal backslashes are doubled. This prevents text from injecting a turn or special token.
    """

    opening: str = "<s>[ROLE]"
    body: str = "[/ROLE]"
    joiner: str = "[MORE]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[ROLE]", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        markers = self.opening, self.body, self.joiner, self.closing
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError(
                "A control string has two or more characters and no backslash"
            )
        for (index, marker), (other_index, other) in product(
            enumerate(markers), repeat=2
        ):
            suffix_overlaps = any(
                other.startswith(marker[start:]) for start in range(1, len(marker))
            )
            if suffix_overlaps or (index != other_index and marker in other):
                raise ValueError(f"The markers {marker!r} and {other!r} can overlap")

    def escape(self, text: Column) -> Column:
        controls = (
            self.opening,
            self.body,
            self.joiner,
            self.closing,
            *self.reserved,
            "\\",
        )
        first_char_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        return regexp_replace(text, first_char_pattern, r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 512,
) -> DataFrame:
    """Format rows of (`conv_id`, `turn`, `role`, `text`) as training text. Other columns are ignored.

    Returns `conv_id`, `part` (0-based), `n_parts`, `formatted` and `loss_spans`: the `start` (0-based) and
    `length`, in code points, of each text from `trained_roles`. Consecutive turns with the same role are merged
    into one message. Conversations with more than `turns_per_part` turns are split into consecutive parts,
    each formatted in its own task and row. Turns and texts are never truncated.

    Null roles and texts are treated as empty strings, and null ids form a single conversation. Null turn
    numbers sort last. Ties are broken by role, then text, and duplicate rows are preserved. Empty input
    returns no rows.
    """
    turns_df = turns.select(
        "conv_id",
        struct(
            isnull("turn").alias("unnumbered"),
            col("turn").alias("number"),
            *(
                coalesce(col(name).cast("string"), lit("")).alias(name)
                for name in ("role", "text")
            ),
        ).alias("turn"),
    )
    parts = (
        _assign_parts(turns_df, turns_per_part)
        .groupBy(*_PART_COLUMNS)
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    parts = parts.select(
        *_PART_COLUMNS,
        _build_segments(_merge_turns(col("turns")), template, trained_roles).alias(
            "pieces"
        ),
    )
    rendered = transform(
        "pieces",
        lambda segment: concat(segment["before"], segment["text"], segment["after"]),
    )
    loss_spans = _compute_loss_spans(col("pieces")).alias("loss_spans")
    return parts.select(
        *_PART_COLUMNS, array_join(rendered, "").alias("formatted"), loss_spans
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array of (`role`, `text`), splitting merged messages back into turns."""

    def parse_message(message: Column) -> Column:
        role = substring_index(
            substring_index(message, template.body, 1), template.opening, -1
        )
        texts = split(
            substring_index(message, template.body, -1), re.escape(template.joiner)
        )
        return transform(
            texts,
            lambda text: struct(
                template.unescape(role).alias("role"),
                template.unescape(text).alias("text"),
            ),
        )

    messages = array_remove(split(formatted, re.escape(template.closing)), "")
    return flatten(transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by `loss_spans`, with no separator."""
    span_texts = transform(
        loss_spans, lambda span: substring(formatted, span["start"] + 1, span["length"])
    )
    return ChatTemplate.unescape(array_join(span_texts, ""))


def compute_conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums of formatted conversations for auditing against their source.

    Returns, per conversation: `n_turns`, `turns_sha256` (over role, newline, text, newline for each turn),
    `loss_chars`, `loss_sha256` and `formatted_chars`. SHA-256 does not support partial aggregation, so all parts
    of a long conversation are collected in one task. Single-part conversations are not shuffled again.
    """
    parsed = parts.withColumn("turns", parse_turns(col("formatted"), template))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed = parsed.select(
        *_PART_COLUMNS,
        size("turns").cast("long").alias("n_turns"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        array_join(lines, "").alias("transcript"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("loss"),
    )

    def concat_parts(name: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("part", name)))[name], ""
        ).alias(name)

    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    merged = (
        parsed.filter("n_parts > 1")
        .groupBy("conv_id")
        .agg(*sums, concat_parts("transcript"), concat_parts("loss"))
    )
    return merged.unionByName(
        parsed.filter("n_parts = 1").drop("part", "n_parts")
    ).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part` and `n_parts`. Long conversations are ranked in buckets to avoid sorting them in a single task."""
    part_counts = turns.groupBy("conv_id").agg(
        ceil(count("*") / turns_per_part).alias("n_parts")
    )
    long_convs = materialised(part_counts.filter("n_parts > 1"))
    single_part = join_lookup(turns, long_convs, ["conv_id"], "left_anti").withColumns(
        {"part": lit(0), "n_parts": lit(1)}
    )

    multi_part = join_lookup(turns, long_convs, ["conv_id"]).withColumn(
        "stretch", floor(col("turn.number") / turns_per_part)
    )
    bucket_window = Window.partitionBy("conv_id").orderBy(
        col("stretch").asc_nulls_last()
    )
    buckets = multi_part.groupBy("conv_id", "stretch").count()
    buckets = buckets.select(
        "conv_id",
        "stretch",
        (F.sum("count").over(bucket_window) - col("count")).alias("before"),
    )
    turn_index = (
        col("before")
        + row_number().over(Window.partitionBy("conv_id", "stretch").orderBy("turn"))
        - 1
    )
    multi_part = join_null_safe(multi_part, buckets, ["conv_id", "stretch"]).withColumn(
        "part", floor(turn_index / turns_per_part)
    )
    return single_part.unionByName(multi_part.select(*_PART_COLUMNS, "turn"))


def _merge_turns(turns: Column) -> Column:
    """Convert turns to messages, merging consecutive turns with the same role."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        same_role = last_message["role"].eqNullSafe(turn["role"])
        texts = when(
            same_role, array_append(last_message["texts"], turn["text"])
        ).otherwise(array(turn["text"]))
        completed = when(same_role, F.slice(messages, 1, size(messages) - 1)).otherwise(
            messages
        )
        return array_append(
            completed, struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    return aggregate(turns, array().cast(_MESSAGES_TYPE), append_turn)


def _build_segments(
    messages: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Build one segment per turn: the escaped `text`, its `before` and `after` delimiters, and a `trained` flag."""

    def split_message(message: Column) -> Column:
        header = concat(
            lit(template.opening), template.escape(message["role"]), lit(template.body)
        )
        return transform(
            message["texts"],
            lambda text, index: struct(
                when(index == 0, header).otherwise(template.joiner).alias("before"),
                template.escape(text).alias("text"),
                when(index == size(message["texts"]) - 1, template.closing)
                .otherwise("")
                .alias("after"),
                message["role"].isin(*trained_roles).alias("trained"),
            ),
        )

    return flatten(transform(messages, split_message))


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["offset"] + F.length(segment["before"])
        length = F.length(segment["text"])
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        return struct(
            (start + length + F.length(segment["after"])).alias("offset"),
            when(segment["trained"], updated_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    initial_value = struct(
        lit(0).alias("offset"), array().cast(_SPANS_TYPE).alias("spans")
    )
    return aggregate(
        segments, initial_value, accumulate_spans, lambda acc: acc["spans"]
    )
