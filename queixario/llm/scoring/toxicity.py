"""Calibrated toxicity scoring with gradient-boosted trees over dense features.

In addition to its seed vocabularies, the model learns a lexicon from the labels. Training features use
out-of-fold lexicons, and the calibration is fitted on out-of-fold predictions, which prevents label
leakage into both the trees and the calibration.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from queixario.llm.batches.arrays import (
    ragged_indices,
    from_list_array,
    matrix_to_list_array,
    mix64,
    find_run_offsets,
)
from queixario.llm.batches.parcels import (
    RecordCodec,
    Records,
    bucket_count,
    concatenate,
    take,
)
from queixario.llm.batches.tasks import chunked_udf, map_chunks
from queixario.llm.corpus import unique_column_name
from queixario.llm.learning.boosting import BoostedTrees, IsotonicCalibration
from queixario.llm.learning.examples import sample_labelled_examples
from queixario.llm.scoring.abuse_features import (
    Lexicon,
    Wording,
    extract_abuse_features,
)
from queixario.storage.scratch import Scratch

_NUM_FOLDS = 5
_MIN_PRECISION = 0.6
_MIN_VOTES = 2
_VOTES_PER_TEXT = 6
_TERMS_PER_BYTE = 0.4
_MENTION_CODEC = RecordCodec(term="i8", example="i4", label="?")
_FEATURES_SCHEMA = "example int, label boolean, features array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. With too few training examples, `trees` is None and every text scores 0."""

    lexicon: Lexicon | None = None
    trees: BoostedTrees | None = None
    calibration: IsotonicCalibration | None = None

    def score(self, docs: DataFrame, output_col: str = "toxicity") -> DataFrame:
        """Add the probability that each text is toxic as `output_col`, replacing any column with that name.

        Null, empty or blank text has toxicity 0. Rows are scored independently on their full text,
        regardless of id, without a shuffle.
        """
        score_udf = chunked_udf(docs.sparkSession, self._probabilities, "double")
        return docs.withColumn(
            output_col, score_udf(make_valid_utf8(col("text").cast("string")))
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose toxicity is below the threshold, with their columns unchanged."""
        score_col = unique_column_name(docs, "_toxicity")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )

    def _probabilities(self, column: pa.Array) -> pa.Array:
        if self.trees is None:
            return pa.array(np.zeros(len(column)))
        is_not_blank = pc.match_substring_regex(column, r"\S").fill_null(False)
        probabilities = self.calibration(
            self.trees.probabilities(extract_abuse_features(column, self.lexicon))
        )
        return pc.if_else(is_not_blank, probabilities, 0.0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 10_000,
    max_bytes: int = 64 * 2**20,
) -> ToxicityModel:
    """Train on documents labelled 1 (toxic) or 0. See `sample_labelled_examples` for limits and invalid labels."""
    with Scratch(docs.sparkSession) as scratch:
        examples = sample_labelled_examples(
            docs, labels, label, max_examples, max_bytes, scratch
        )
        examples = examples.withColumn("text", make_valid_utf8("text"))
        mentions = _collect_candidate_mentions(
            examples, bucket_count(max_bytes * _TERMS_PER_BYTE)
        )
        folds = mentions["example"].to_numpy() % _NUM_FOLDS
        lexicons = [
            _learn_lexicon(mentions.filter(folds != fold)) for fold in range(_NUM_FOLDS)
        ]
        sample = (
            map_chunks(examples, partial(_extract_features, lexicons), _FEATURES_SCHEMA)
            .toArrow()
            .sort_by("example")
        )
    if sample.num_rows < 2:
        return ToxicityModel()

    features = from_list_array(sample["features"])[0].reshape(sample.num_rows, -1)
    is_toxic = sample["label"].to_numpy()
    oof_probs = np.zeros(len(features))
    for fold in range(_NUM_FOLDS):
        held_out = sample["example"].to_numpy() % _NUM_FOLDS == fold
        oof_probs[held_out] = BoostedTrees.fit(
            features[~held_out], is_toxic[~held_out]
        ).probabilities(features[held_out])
    return ToxicityModel(
        _learn_lexicon(mentions),
        BoostedTrees.fit(features, is_toxic),
        IsotonicCalibration.fit(oof_probs, is_toxic),
    )


def _collect_candidate_mentions(examples: DataFrame, buckets: int) -> pa.Table:
    """Collect (term, example, label) for terms found in several toxic examples and at most as many non-toxic ones."""
    packed_df = map_chunks(
        examples, partial(_extract_mentions, buckets), _MENTION_CODEC.schema
    )
    schema = "term long, example int, label boolean"
    return _MENTION_CODEC.reduce(
        packed_df,
        buckets,
        lambda _, batches: [_filter_candidate_mentions(batches)],
        schema,
    ).toArrow()


def _extract_mentions(buckets: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    tokenised = Wording(chunk["text"])
    terms, word_indices = tokenised.terms
    row_indices = tokenised.words.owners[word_indices]
    order = np.argsort(pair_hashes := terms ^ mix64(row_indices))
    unique_indices = np.sort(order[find_run_offsets(pair_hashes[order])[:-1]])
    mentions = {
        name: chunk[name].to_numpy(zero_copy_only=False)[row_indices[unique_indices]]
        for name in ("example", "label")
    }
    return _MENTION_CODEC.pack(
        mentions | {"term": terms[unique_indices]}, terms[unique_indices] % buckets
    )


def _filter_candidate_mentions(batches: Iterator[Records]) -> pa.RecordBatch:
    """Filter a bucket to candidate terms. Terms are deduplicated per example, so the bucket fits in memory."""
    mentions = concatenate(*batches)
    _, term_ids, doc_counts = np.unique(
        mentions["term"], return_inverse=True, return_counts=True
    )
    toxic_counts = np.bincount(term_ids, mentions["label"])
    return pa.record_batch(
        take(
            mentions,
            ((toxic_counts >= _MIN_VOTES) & (2 * toxic_counts >= doc_counts))[term_ids],
        )
    )


def _learn_lexicon(mentions: pa.Table) -> Lexicon:
    """Build a lexicon by having each toxic text vote for its top terms, which excludes words that merely co-occur."""
    terms, term_ids = np.unique(
        mentions["term"].to_numpy().view(np.uint64), return_inverse=True
    )
    is_toxic = mentions["label"].to_numpy().astype(bool)
    example_ids = mentions["example"].to_numpy()
    toxic_counts = np.bincount(term_ids, is_toxic)
    doc_counts = np.bincount(term_ids)
    log_odds = np.log((toxic_counts + 1) / (doc_counts - toxic_counts + 1))

    candidates = np.flatnonzero(
        is_toxic & (toxic_counts >= _MIN_PRECISION * doc_counts)[term_ids]
    )
    candidates = candidates[
        np.lexsort(
            (
                term_ids[candidates],
                -log_odds[term_ids[candidates]],
                example_ids[candidates],
            )
        )
    ]
    _, ranks = ragged_indices(np.diff(find_run_offsets(example_ids[candidates])))
    is_selected = (
        np.bincount(term_ids[candidates[ranks < _VOTES_PER_TEXT]], minlength=len(terms))
        >= _MIN_VOTES
    )
    return Lexicon(terms[is_selected], log_odds[is_selected])


def _extract_features(
    lexicons: Sequence[Lexicon], chunk: pa.RecordBatch
) -> pa.RecordBatch:
    folds = chunk["example"].to_numpy() % _NUM_FOLDS
    batches = []
    for fold in np.unique(folds):
        fold_batch = chunk.filter(folds == fold)
        features = matrix_to_list_array(
            extract_abuse_features(fold_batch["text"], lexicons[fold])
        )
        batches.append(
            fold_batch.drop_columns("text").append_column("features", features)
        )
    return pa.concat_batches(batches)
