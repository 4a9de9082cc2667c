"""Document quality scoring, based on the fraction of a text that is in good lines.

A conditional random field (CRF) labels each line from its own features and those of neighbouring lines. The
features describe only line structure, so one model works for all languages with space-delimited words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from queixario.llm.batches.arrays import (
    count_per_row,
    from_list_array,
    mix64,
    to_list_array,
)
from queixario.llm.batches.tasks import chunked_udf, map_chunks, struct_array
from queixario.llm.batches.texts import Kind, Texts
from queixario.llm.corpus import with_derived_columns
from queixario.llm.learning.chain_crf import ChainCrf, Chains
from queixario.llm.learning.examples import sample_labelled_examples
from queixario.storage.scratch import Scratch

_SHORT_WORD_BYTES = 3
_FEATURES_SCHEMA = (
    "example int, label boolean, features array<float>, sizes array<long>"
)


@dataclass(frozen=True)
class QualityModel:
    """A line-level quality model. With no training examples, `field` is None and line probabilities default to 0.5."""

    field: ChainCrf | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `line_quality`, the probability that each line is good, and `quality`, its length-weighted mean.

        Existing columns with those names are replaced. Null, empty or blank text has quality 0. Rows are
        scored independently on their full text, regardless of id, without a shuffle.
        """
        score_udf = chunked_udf(
            docs.sparkSession,
            self._scores,
            "quality double, line_quality array<double>",
        )
        return with_derived_columns(
            docs,
            score_udf(col("text").cast("string")),
            lambda result: {name: result[name] for name in ("quality", "line_quality")},
        )

    def _scores(self, column: pa.Array) -> pa.StructArray:
        lines, has_words = build_line_chains(column)
        marginals = (
            self.field.marginals(lines)
            if self.field
            else np.full(len(lines.weights), 0.5)
        )
        marginals *= np.repeat(has_words, np.diff(lines.bounds))
        return struct_array(
            quality=lines.mean(marginals).clip(0, 1),
            line_quality=to_list_array(marginals, lines.bounds),
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 4000,
    max_bytes: int = 32 * 2**20,
) -> QualityModel:
    """Train on documents labelled 1 (good) or 0. See `sample_labelled_examples` for limits and invalid labels."""
    with Scratch(docs.sparkSession) as scratch:
        examples = sample_labelled_examples(
            docs, labels, label, max_examples, max_bytes, scratch
        )
        sample = (
            map_chunks(examples, _extract_features, _FEATURES_SCHEMA)
            .toArrow()
            .sort_by("example")
        )
    if sample.num_rows == 0:
        return QualityModel(None)
    line_lengths, offsets = from_list_array(sample["sizes"])
    features = (
        from_list_array(sample["features"])[0]
        .reshape(len(line_lengths), -1)
        .astype(np.float64)
    )
    return QualityModel(
        ChainCrf.fit(
            Chains(features, line_lengths, offsets), sample["label"].to_numpy()
        )
    )


def build_line_chains(column: pa.Array) -> tuple[Chains, np.ndarray]:
    """Return each text's chain of line features, weighted by byte length, and a mask of texts that contain words."""
    texts = Texts.of(column)
    lines = texts.lines()
    words = texts.words()
    kinds = texts.kinds()
    word_offsets = np.searchsorted(
        words.starts, np.append(lines.starts, len(texts.data))
    )
    word_counts = np.diff(word_offsets)
    line_word_hashes = words.hashes() ^ np.repeat(
        mix64(np.arange(len(lines))), word_counts
    )
    first_kind = kinds[words.starts]
    last_kind = kinds[words.ends - 1]

    def byte_fraction(kind: Kind) -> np.ndarray:
        return (
            np.add.reduceat(kinds == kind, lines.starts, dtype=np.int32) / lines.lengths
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return count_per_row(mask, word_offsets) / np.maximum(word_counts, 1)

    def get_word_flags(mask: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return np.append(mask, False)[indices] & (word_counts > 0)

    features = [
        np.log(lines.lengths),
        np.log(lines.lengths / np.maximum(word_counts, 1)),
        word_counts == 0,
        *map(byte_fraction, Kind),
        word_fraction(words.lengths <= _SHORT_WORD_BYTES),
        word_fraction(first_kind == Kind.UPPER),
        word_fraction((first_kind == Kind.SYMBOL) | (last_kind == Kind.SYMBOL)),
        word_fraction(np.diff(line_word_hashes, prepend=np.uint64(0)) == 0),
        word_fraction(_is_duplicate(line_word_hashes)),
        get_word_flags(first_kind == Kind.UPPER, word_offsets[:-1]),
        get_word_flags(last_kind == Kind.STOP, word_offsets[1:] - 1),
        np.log(_count_occurrences(lines.hashes() ^ mix64(lines.owners)))
        * (word_counts > 0),
    ]
    return (
        Chains(
            np.column_stack(features).astype(np.float32), lines.lengths, lines.bounds
        ),
        words.counts > 0,
    )


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask that flags all but one occurrence of each value."""
    order = np.argsort(values)
    mask = np.zeros(len(values), bool)
    mask[order[1:]] = np.diff(values[order]) == 0
    return mask


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _extract_features(chunk: pa.RecordBatch) -> pa.RecordBatch:
    lines, has_words = build_line_chains(chunk["text"])
    features = to_list_array(
        lines.features.ravel(), lines.bounds * lines.features.shape[1]
    )
    feature_columns = {
        "features": features,
        "sizes": to_list_array(lines.weights, lines.bounds),
    }
    return pa.record_batch(
        {"example": chunk["example"], "label": chunk["label"], **feature_columns}
    ).filter(has_words)
