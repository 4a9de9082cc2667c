import random
from collections import Counter

import pytest

from queixario.llm.batches import parcels
from queixario.llm.dedup.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.samples import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_random_words,
    tokenize,
)


def deduplicate_brute_force(texts, window):
    texts = [tokenize(text) for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(texts, ngrams_by_doc):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, window):
    result = remove_repeated_passages(make_documents_df(spark, rows), window).collect()
    expected = deduplicate_brute_force([text for _, text in rows], window)
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, *tokenize(row.text)) for row in result
    ) == Counter(
        (
            doc_id,
            len(tokenize(text)),
            len(tokenize(text)) - len(remaining_words),
            *remaining_words,
        )
        for (doc_id, text), remaining_words in zip(rows, expected)
    )
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_window_length_passages_at_every_alignment(spark, monkeypatch):
    monkeypatch.setattr(parcels, "RECORDS_PER_BUCKET", 2000)
    texts = []
    for alignment in range(21 * 21):
        for length in (34, 35):
            passage = make_random_words(f"{alignment} {length}", length)
            for prefix_length in divmod(alignment, 21):
                padding = [f"w{len(texts)}"]
                texts.append(
                    " ".join(
                        padding * prefix_length + passage + padding * (alignment % 2)
                    )
                )
    assert_matches_brute_force(spark, list(enumerate(texts)), 35)


@pytest.mark.parametrize("window", [1, 12, 50])
def test_handles_edge_case_rows_and_overlapping_repeats(strained, window):
    rng = random.Random(window)
    long_doc = make_random_words("long", 60_000)
    rows = [
        *enumerate(
            " ".join(rng.choices("ab", k=rng.randint(0, 150))) for _ in range(40)
        ),
        *enumerate(BLANK_TEXTS, 100),
        (200, " ".join(long_doc + long_doc[30_000:30_060])),
        (201, "la " * 80),
        *[(202, " ".join(make_random_words("twice", 70)))] * 2,
        (202, " ".join(make_random_words("same id", 70))),
        (None, " ".join(long_doc[-55:])),
        (None, " ".join(make_random_words("no id", 70))),
        (0, " ".join(long_doc[-55:]).upper()),
    ]
    assert_matches_brute_force(strained, rows, window)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a\tb x y z\nc  d x y z"),
        (2, "x  y\nz"),
        (3, " left  alone\n"),
        (4, None),
    ]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [" a\tb c  d ", "", " left  alone\n", None]
    assert [row.removed for row in result] == [[(2, 5), (7, 10)], [(0, 3)], [], []]


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
