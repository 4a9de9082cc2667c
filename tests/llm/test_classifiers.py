import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from queixario.llm.learning.boosting import BoostedTrees, IsotonicCalibration
from queixario.llm.learning.chain_crf import Chains, forward_backward
from queixario.llm.learning.examples import sample_labelled_examples
from queixario.llm.scoring.abuse_features import (
    Lexicon,
    Wording,
    extract_abuse_features,
)
from queixario.llm.scoring.quality import train_quality_model
from queixario.llm.scoring.toxicity import train_toxicity_model
from queixario.storage.scratch import Scratch
from tests.llm.samples import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_random_words,
    prose,
)

# Synthetic insults in a language that no seed lexicon covers.
INSULTS = ["grumpfen", "grumpfig", "Grumpfer", "zwirbelst", "zwirbeln"]


def make_labels_df(spark, rows, label_col):
    return spark.createDataFrame(list(rows), f"doc_id long, {label_col} int")


def junk(seed):
    """Generate deliberately corrupted text."""
    words = make_random_words(seed, 40)
    return [
        " | ".join(words),
        "### ".join(words),
        " ".join(word for word in words[:8] for _ in range(5)),
    ][seed % 3]


def make_toxic_text(seed, insults=INSULTS):
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for _ in range(rng.randint(2, 4)):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def test_crf_marginals_match_brute_force():
    log_odds = np.array([0.3, -2.0, 1.1, 0.4, 5.0, -0.7, 0.2])
    coupling = 1.3
    chains = Chains(np.zeros((7, 0)), np.ones(7), np.array([0, 4, 5, 7]))
    labellings = np.array(list(itertools.product([0, 1], repeat=7)))
    agreements = (labellings[:, 1:] == labellings[:, :-1])[:, [0, 1, 2, 5]].sum(axis=1)
    weights = np.exp(labellings @ log_odds + coupling * agreements)
    marginals, expected_agreements = forward_backward(chains, log_odds, coupling)
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    assert expected_agreements == pytest.approx(weights @ agreements / weights.sum())


def test_quality_is_length_weighted_mean_of_line_scores(spark):
    texts = [
        junk(seed) if seed % 4 == 0 else prose(seed, 30 + seed % 90)
        for seed in range(400)
    ]
    labels_df = make_labels_df(
        spark, ((seed, int(seed % 4 > 0)) for seed in range(300)), "quality"
    )
    model = train_quality_model(make_documents_df(spark, enumerate(texts)), labels_df)

    mixed_text = "\n".join([prose(1, 30_000), *map(junk, range(1000))])
    rows = [
        *list(enumerate(texts))[300:],
        (400, mixed_text),
        *enumerate(BLANK_TEXTS, 401),
        (None, None),
        (None, None),
    ]
    result = model.score(make_documents_df(spark, rows)).collect()
    assert [row.quality > 0.5 for row in result[:100]] == [
        seed % 4 > 0 for seed in range(300, 400)
    ]
    line_scores = np.array(result[100].line_quality)
    lengths = [len(line) + 1 for line in mixed_text.encode().split(b"\n")]
    assert line_scores[:1000].mean() > 0.9 and line_scores[1000:].mean() < 0.1
    assert result[100].quality == pytest.approx(
        np.average(line_scores, weights=lengths)
    )
    assert [row.quality for row in result[101:]] == [0] * 5
    assert_conflicting_columns_preserved(result)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) != (features[:, 2] > 0.6)
    predicted = (
        BoostedTrees.fit(features[:2000], labels[:2000]).probabilities(features[2000:])
        > 0.5
    )
    assert np.mean(predicted == labels[2000:]) > 0.95


def test_isotonic_calibration_pools_adjacent_violators_and_ties():
    calibrator = IsotonicCalibration.fit(
        np.array([1.0, 2, 3, 4, 4, 5]), np.array([0, 1, 0, 0, 1, 1], bool)
    )
    assert calibrator(np.array([0, 1, 2, 3, 4, 4.5, 9])).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        0.75,
        1,
    ]


def test_normalizes_obfuscated_words():
    # Synthetic abusive text.
    obfuscated, plain = (
        Wording(pa.array([text]))
        for text in ("ID10T, st*pid l0ser!!! 2024", "idiot stupid loser")
    )
    assert obfuscated.hashes.tolist() == plain.hashes.tolist()
    assert (obfuscated.stand_ins[0], plain.stand_ins[0]) == (4, 0)


def test_insult_pronoun_proximity_respects_document_boundaries():
    # Synthetic abusive text.
    texts = [
        "you idiot " + "well " * 9,
        "you " + "well " * 9 + "idiot ",
        "idiot",
        "you",
        "idiot",
    ]
    near, far, isolated, _, after_pronoun_doc = extract_abuse_features(
        pa.array(texts), Lexicon(np.empty(0, np.uint64), np.empty(0))
    )
    assert np.sum(near > far) == 2 and not np.any(near < far)
    assert isolated.tolist() == after_pronoun_doc.tolist()


def test_toxicity_model_generalizes_to_unseen_inflections(spark):
    texts = [
        make_toxic_text(seed) if seed % 7 == 0 else prose(seed) for seed in range(500)
    ]
    labels_df = make_labels_df(
        spark, ((seed, int(seed % 7 == 0)) for seed in range(400)), "toxic"
    )
    model = train_toxicity_model(make_documents_df(spark, enumerate(texts)), labels_df)

    toxic_texts = [
        make_toxic_text(1, ["grumpfung", "zwirbelte"]),
        f"{prose(2, 50_000)} {make_toxic_text(3)}",
    ]
    rows = [
        *list(enumerate(texts))[400:],
        *enumerate(toxic_texts, 600),
        *((None, text) for text in BLANK_TEXTS),
    ]
    non_toxic_rows = model.drop_toxic(make_documents_df(spark, rows)).collect()
    assert [row.doc_id for row in non_toxic_rows] == [
        *(seed for seed in range(400, 500) if seed % 7),
        None,
        None,
        None,
    ]
    assert_conflicting_columns_preserved(non_toxic_rows)


@pytest.mark.parametrize(
    ("train", "label", "score", "without_examples"),
    [
        (train_quality_model, "quality", "quality", 0.5),
        (train_toxicity_model, "toxic", "toxicity", 0.0),
    ],
)
def test_handles_empty_tables_and_single_class_labels(
    spark, train, label, score, without_examples
):
    docs_df = make_documents_df(spark, enumerate(map(prose, range(12))))
    empty_df = make_documents_df(spark, [])
    untrained_model = train(empty_df, make_labels_df(spark, [], label))
    assert untrained_model.score(empty_df).isEmpty()
    assert untrained_model.score(docs_df).first()[score] == pytest.approx(
        without_examples
    )
    assert (
        train(docs_df, make_labels_df(spark, ((seed, 1) for seed in range(12)), label))
        .score(docs_df)
        .first()[score]
        > 0.9
    )


def test_sampling_respects_row_and_byte_limits_and_ignores_invalid_labels(spark):
    docs_df = make_documents_df(
        spark,
        [*((doc_id, "x" * 10) for doc_id in range(50)), (0, "x" * 10), (None, "x")],
    )
    labels_df = make_labels_df(
        spark,
        [*((doc_id, 0) for doc_id in range(-99, 20)), (0, 1), (30, None), (None, 1)],
        "mark",
    )
    with Scratch(spark) as scratch:

        def collect_sample(max_examples, max_bytes):
            return sample_labelled_examples(
                docs_df, labels_df, "mark", max_examples, max_bytes, scratch
            ).collect()

        assert sorted(row.label for row in collect_sample(20, 1000)) == [False] * 19 + [
            True
        ]
        assert sorted(row.example for row in collect_sample(5, 1000)) == [0, 1, 2, 3, 4]
        assert len(collect_sample(20, 39)) == 3
