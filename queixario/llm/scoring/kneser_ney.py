"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Each text is tokenised into a start token, its ASCII-lowercased words, and an end token. No n-grams are pruned.

Each order is counted in one pass over the corpus, highest order first. Kneser-Ney needs sums over the
*distinct* higher-order n-grams that extend each n-gram. An n-gram that occurs `c` times is weighted by
`1 / c` at each occurrence, with `c` looked up in the previous pass's table. Every statistic is then a sum
by key with partial aggregation before the shuffle, so frequent words and contexts do not become hot keys.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, element_at, get, lit

from queixario.llm.batches.arrays import counts_to_offsets, ragged_indices, mix64
from queixario.llm.batches.parcels import bucket_count
from queixario.llm.batches.tasks import chunked_udf, map_chunks, struct_array
from queixario.llm.batches.texts import Texts
from queixario.llm.corpus import estimate_word_count, with_derived_columns
from queixario.llm.scoring.hash_arrays import Entries, ShardedHashTable
from queixario.storage.folders import SharedPath
from queixario.storage.scratch import get_checkpoint_dir, shuffles_released

# Indices of the statistics stored per n-gram. ADJUSTED is the number of distinct preceding words, or the raw
# count if the n-gram starts a text. For a context, TOTAL sums the adjusted counts of its continuations and MASS
# is the amount discounted from them. Highest-order n-grams store only a count, which is also their adjusted count.
_COUNT, _TOTAL, _MASS, _ADJUSTED = 0, 1, 2, -1

_START, _END = 1, 2
# Discounts for counts of 0, 1, 2 and 3+, used when there are too few rare n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_BASELINE_PSEUDO_COUNT = 0.1
_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score", "perplexity")


@dataclass(frozen=True)
class NgramLevel:
    """Statistics for the n-grams of one order. The start token alone is a context, but is not counted as an n-gram."""

    table: ShardedHashTable
    grams: int
    occurrences: int
    adjusted: int
    # Counts of counts: the number of n-grams with an adjusted count of 1, 2, 3 and 4.
    rare: tuple[int, int, int, int]

    @cached_property
    def discounts(self) -> np.ndarray:
        if not all(self.rare):
            return np.array(_FALLBACK_DISCOUNTS)
        ratio = self.rare[0] / (self.rare[0] + 2 * self.rare[1])
        estimates = [
            count - (count + 1) * ratio * self.rare[count] / self.rare[count - 1]
            for count in (1, 2, 3)
        ]
        return np.array(
            [0.0, *estimates] if min(estimates) > 0 else _FALLBACK_DISCOUNTS
        )

    def discount(self, adjusted_counts: np.ndarray) -> np.ndarray:
        return self.discounts[np.minimum(adjusted_counts, 3).astype(np.int64)]

    @cached_property
    def look_up(self) -> Callable[[np.ndarray], np.ndarray]:
        return self.table.reader()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with unigrams first in `levels`. It only references its files, so it is cheap to send to tasks."""

    levels: Sequence[NgramLevel]

    @property
    def training_tokens(self) -> int:
        return self.levels[0].occurrences

    @property
    def vocabulary_size(self) -> int:
        return self.levels[0].grams

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the following columns, replacing any with the same name:

        - `n_tokens`: the word count plus the end token; `n_known`: how many of those were seen in training;
        - `score`: the log10 probability of the text; `perplexity`: its per-token perplexity;
        - `base_score`: the log10 probability under a unigram baseline with add-0.1 smoothing.

        Null text is treated as empty and has only the end token. All out-of-vocabulary words are treated as
        one unknown token. Rows are scored independently, regardless of id or length, without a shuffle.
        """
        schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
        scores = chunked_udf(docs.sparkSession, self._scores, schema)(
            col("text").cast("string")
        )
        return with_derived_columns(
            docs, scores, lambda result: {name: result[name] for name in _SCORE_COLUMNS}
        )

    def _scores(self, column: pa.Array) -> pa.StructArray:
        tokens = _Tokens(column)
        unigrams = self.levels[0]
        num_outcomes = self.vocabulary_size + 1
        entries = unigrams.look_up(tokens.grams(1))
        counts = entries[:, _COUNT]
        baseline = (counts + _BASELINE_PSEUDO_COUNT) / (
            self.training_tokens + _BASELINE_PSEUDO_COUNT * num_outcomes
        )

        n1, n2, *_ = unigrams.rare
        mass = unigrams.discounts @ [0, n1, n2, unigrams.grams - n1 - n2]
        probability = _interpolate(
            unigrams,
            entries,
            np.full(len(counts), 1 / num_outcomes),
            unigrams.adjusted,
            mass,
        )
        for length, level in enumerate(self.levels[1:], 2):
            contexts = entries[:-1]
            entries = level.look_up(tokens.grams(length))
            total = np.where(tokens.places[1:] >= length - 1, contexts[:, _TOTAL], 0)
            probability[1:] = _interpolate(
                level, entries[1:], probability[1:], total, contexts[:, _MASS]
            )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                np.where(tokens.places > 0, values, 0), tokens.bounds[:-1]
            )

        n_tokens = np.diff(tokens.bounds) - 1
        score = sum_per_text(np.log10(probability))
        return struct_array(
            n_tokens=n_tokens,
            n_known=sum_per_text(counts > 0),
            base_score=sum_per_text(np.log10(baseline)),
            score=score,
            perplexity=10 ** (-score / n_tokens),
        )


def train_language_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> LanguageModel:
    """Count all n-grams of up to `order` tokens and write them to new tables under `folder`.

    The folder defaults to `spark.checkpoint.dir` and may be on any file system shared by the executors.

    Only `text` is read. Null text is treated as empty, and rows are not deduplicated. If the input is
    empty, every token is out of vocabulary and has probability 1.
    """
    if order < 1:
        raise ValueError("The order is at least 1")
    spark = docs.sparkSession
    texts = docs.select(col("text").cast("string"))
    base_dir = (
        SharedPath(spark, folder) if folder else get_checkpoint_dir(spark)
    ).absolute()
    prefix = f"queixario-ngrams-{uuid.uuid4().hex}"
    num_shards = bucket_count(estimate_word_count(docs))
    levels: list[NgramLevel] = []
    with shuffles_released(spark):
        for length in range(order, 0, -1):
            longer = levels[0] if levels else None
            table = ShardedHashTable(
                str(base_dir / f"{prefix}-{length}"),
                num_shards,
                width=4 if longer else 1,
            )
            levels.insert(0, _count_ngrams(texts, length, table, longer))
    return LanguageModel(levels)


def _count_ngrams(
    texts: DataFrame, length: int, table: ShardedHashTable, longer: NgramLevel | None
) -> NgramLevel:
    packed_df = map_chunks(
        texts,
        partial(_extract_ngram_entries, length, longer),
        table.parcels.schema,
        table.pack,
    )
    table.write(packed_df, _round_sums)
    adjusted = element_at("numbers", _ADJUSTED)
    count = get("numbers", _COUNT)
    metrics = adjusted > 0, count, adjusted, *(adjusted == k for k in (1, 2, 3, 4))
    sums = (
        coalesce(F.sum(col("keys") * metric.cast("long")), lit(0)) for metric in metrics
    )
    num_ngrams, occurrences, adjusted_total, *counts_of_counts = (
        table.distinct_rows(texts.sparkSession).agg(*sums).first()
    )
    return NgramLevel(
        table, num_ngrams, occurrences, adjusted_total, tuple(counts_of_counts)
    )


def _extract_ngram_entries(
    length: int, longer: NgramLevel | None, chunk: pa.RecordBatch
) -> Entries:
    tokens = _Tokens(chunk["text"])
    if longer is None:
        end_indices = np.flatnonzero(tokens.places >= max(length - 1, 1))
        return tokens.grams(length)[end_indices], np.ones((len(end_indices), 1))

    longer_stats = longer.look_up(tokens.grams(length + 1))
    weights = (tokens.places >= length) / np.maximum(longer_stats[:, _COUNT], 1)
    stats = np.zeros((len(weights), 4))
    stats[:, _COUNT] = tokens.places > 0
    stats[:, _ADJUSTED] = np.where(tokens.places >= length, weights, stats[:, _COUNT])
    stats[:-1, _TOTAL] = (weights * longer_stats[:, _ADJUSTED])[1:]
    stats[:-1, _MASS] = (weights * longer.discount(longer_stats[:, _ADJUSTED]))[1:]
    end_indices = np.flatnonzero(tokens.places >= length - 1)
    return tokens.grams(length)[end_indices], stats.take(end_indices, axis=0)


def _round_sums(sums: np.ndarray) -> np.ndarray:
    """Round off floating-point summation error so that equal rows can be deduplicated."""
    rounded = np.rint(sums)
    if sums.shape[1] > _MASS:
        rounded[:, _MASS] = sums[:, _MASS].astype(np.float32)
    return rounded


def _interpolate(
    level: NgramLevel,
    entries: np.ndarray,
    lower_prob: np.ndarray,
    total: np.ndarray | int,
    mass: np.ndarray | float,
) -> np.ndarray:
    """Return the interpolated probability at one order, backing off to the lower order for unseen contexts."""
    adjusted = entries[:, _ADJUSTED]
    return np.where(
        total > 0,
        (adjusted - level.discount(adjusted) + mass * lower_prob)
        / np.maximum(total, 1),
        lower_prob,
    )


class _Tokens:
    def __init__(self, column: pa.Array):
        words = Texts.of(column).ascii_lower().words()
        self.bounds = counts_to_offsets(words.counts + 2)
        _, self.places = ragged_indices(words.counts + 2)
        tokens = np.full(self.bounds[-1], _END, np.uint64)
        tokens[self.bounds[:-1]] = _START
        tokens[np.arange(len(words)) + 2 * words.owners + 1] = words.hashes()
        self._grams = [mix64(tokens)]

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of the `length` tokens ending at each position; undefined if they cross a text boundary."""
        while len(self._grams) < length:
            self._grams.append(mix64(np.roll(self._grams[-1], 1)) ^ self._grams[0])
        return self._grams[length - 1]
