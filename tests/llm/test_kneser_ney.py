import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from queixario.llm.batches import parcels
from queixario.llm.batches.arrays import from_binary_array, find_run_offsets
from queixario.llm.scoring import hash_arrays
from queixario.llm.scoring.hash_arrays import ShardedHashTable
from queixario.llm.scoring.kneser_ney import train_language_model
from queixario.storage.scratch import CHECKPOINT_DIR_KEY
from tests.llm.samples import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_random_words,
    tokenize_lowercase,
)

START, END = object(), object()


class ReferenceModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter()
        for text in texts:
            tokens = (START, *tokenize_lowercase(text), END)
            for end in range(2, len(tokens) + 1):
                counts.update(
                    tokens[start:end] for start in range(max(end - order, 0), end)
                )
        self.unigrams = {
            ngram[0]: count for ngram, count in counts.items() if len(ngram) == 1
        }
        continuation_counts = Counter(ngram[1:] for ngram in counts)
        self.after = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] is START
                else continuation_counts[ngram]
            )
            self.after[ngram[:-1]][ngram[-1]] = adjusted_count
            counts_of_counts[len(ngram)][adjusted_count] += 1
        self.discounts = {
            length: [
                0,
                *(
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ),
            ]
            for length, n in counts_of_counts.items()
        }

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.unigrams) + 1)
        )
        if context not in self.after:
            return lower_order_prob
        next_token_counts = self.after[context]
        discounts = self.discounts[len(context) + 1]
        discounted_mass = sum(
            discounts[min(count, 3)] for count in next_token_counts.values()
        )
        count = next_token_counts.get(token, 0)
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(next_token_counts.values())

    def scores(self, text):
        tokens = (START, *tokenize_lowercase(text), END)
        counts = [self.unigrams.get(token, 0) for token in tokens[1:]]
        smoothed_total = sum(self.unigrams.values()) + 0.1 * (len(self.unigrams) + 1)
        contexts = (
            tokens[max(position - self.order + 1, 0) : position]
            for position in range(1, len(tokens))
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in counts),
            sum(map(math.log10, map(self.probability, contexts, tokens[1:]))),
        )


def make_zipf_texts(seed, count):
    rng = random.Random(seed)
    vocabulary = ["A", "a", "É", "é", "</s>", *make_random_words(0, 800)]
    weights = [1 / rank**1.2 for rank in range(1, len(vocabulary) + 1)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 40)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(parcels, "RECORDS_PER_BUCKET", 1500)
    train_texts = [*make_zipf_texts(1, 500), *BLANK_TEXTS, *make_zipf_texts(1, 5)]
    eval_texts = [
        *train_texts[:20],
        *make_zipf_texts(2, 20),
        *BLANK_TEXTS,
        "never seen before",
    ]
    model = train_language_model(
        make_documents_df(spark, ((None, text) for text in train_texts)), order
    )
    result = (
        model.score(make_documents_df(spark, enumerate(eval_texts)))
        .orderBy("doc_id")
        .collect()
    )

    reference = ReferenceModel(train_texts, order)
    assert model.training_tokens == sum(reference.unigrams.values())
    for row, text in zip(result, eval_texts, strict=True):
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.scores(text)
        )
    assert_conflicting_columns_preserved(result)


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the values passed to each `ShardedHashTable.write` call, as one 2-D array per packed row."""
    tables = []
    original_write = ShardedHashTable.write

    def spy_write(table, packed_df, rounded):
        tables.append(
            [
                np.frombuffer(row.numbers).reshape(-1, table.width)
                for row in packed_df.collect()
            ]
        )
        original_write(table, packed_df, rounded)

    monkeypatch.setattr(ShardedHashTable, "write", spy_write)
    return tables


def test_task_aggregates_ngrams_across_chunks_before_shuffle(spark, shuffled):
    # This many rows span several chunks regardless of text length.
    train_texts = [
        *make_zipf_texts(1, 300),
        *BLANK_TEXTS * 3000,
        *make_zipf_texts(2, 300),
        *make_zipf_texts(1, 5),
    ]
    model = train_language_model(
        make_documents_df(spark, ((1, text) for text in train_texts)).coalesce(1)
    )
    unigrams, bigrams, trigrams = (level.grams for level in model.levels)
    assert [sum(map(len, table)) for table in shuffled] == [
        trigrams,
        bigrams,
        unigrams + len([START]),
    ]

    eval_texts = [*train_texts[:20], *BLANK_TEXTS, *make_zipf_texts(3, 20)]
    reference = ReferenceModel(train_texts, 3)
    for row in model.score(make_documents_df(spark, enumerate(eval_texts))).collect():
        scores = row.n_tokens, row.n_known, row.base_score, row.score
        assert scores == pytest.approx(reference.scores(eval_texts[row.doc_id]))


def test_equal_counts_are_contiguous_in_shuffle_data(spark, shuffled):
    train_language_model(
        make_documents_df(spark, enumerate(make_zipf_texts(1, 500))), order=1
    )
    for counts in shuffled[0]:
        assert len(find_run_offsets(*counts.T)) - 1 == len(np.unique(counts))


def test_pack_limits_buffered_keys_and_preserves_counts(monkeypatch):
    monkeypatch.setattr(hash_arrays, "_MOST_HELD_KEYS", 100)
    key_batches = [
        [],
        *([0, 0, *range(start, start + 20)] for start in range(1, 1001, 20)),
        [],
    ]
    packed = ShardedHashTable("unused", 1, 1).pack(
        (np.array(keys, np.uint64), np.ones((len(keys), 1))) for keys in key_batches
    )
    combined = pa.concat_batches(list(packed))
    assert (
        max(len(np.frombuffer(keys, "u4")) for keys in combined["ending"].to_pylist())
        <= 100
    )
    counts = np.bincount(
        from_binary_array(combined["ending"], "u4"),
        from_binary_array(combined["numbers"], "f8"),
    )
    assert counts.tolist() == [100, *[1] * 1000]


def test_probabilities_sum_to_one_when_discounts_cannot_be_estimated(spark):
    model = train_language_model(make_documents_df(spark, [(1, "a a b")]), order=1)
    end_score, *word_scores = (
        row.score
        for row in model.score(
            make_documents_df(spark, enumerate(["", "a", "b", "unseen"]))
        ).collect()
    )
    assert 10**end_score + sum(
        10 ** (score - end_score) for score in word_scores
    ) == pytest.approx(1)


def test_long_text_is_not_truncated(spark):
    docs_df = make_documents_df(spark, [(1, "a b " * 700_000)])
    (row,) = train_language_model(docs_df).score(docs_df).collect()
    assert row.n_tokens == row.n_known == 1_400_001
    assert row.perplexity == pytest.approx(1, abs=0.001)


def test_model_can_be_stored_on_filesystem_only_accessible_to_spark(spark, tmp_path):
    def train_and_score(model_dir):
        docs_df = make_documents_df(spark, enumerate(make_zipf_texts(1, 50)))
        return (
            train_language_model(docs_df, folder=model_dir)
            .score(docs_df)
            .orderBy("doc_id")
            .collect()
        )

    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./shared", tmp_path.as_uri()
    )
    assert train_and_score("viewfs://models/shared/not mounted") == train_and_score(
        str(tmp_path / "mounted 100%")
    )
    assert any((tmp_path / "not mounted").rglob("part-*"))


def test_empty_tables(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).isEmpty()
    assert model.score(make_documents_df(spark, [(1, "a b")])).select(
        "n_known", "score"
    ).first() == (0, 0)
