import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from queixario.llm.dedup.chosen_path import required_tree_count
from queixario.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.samples import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_random_words,
    tokenize_lowercase,
    prose,
)
from tests.support import assert_same_rows


def compute_expected_groups(rows, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_lowercase(text)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and Fraction(
            overlap, len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ) >= Fraction(str(threshold)):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    ]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["the", f"new{rng.random()}"])
    return words


def assign_random_ids(texts):
    return list(zip(random.Random(0).sample(range(-500, 5000), len(texts)), texts))


def test_groups_match_reference_for_transitive_matches_thresholds_and_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        *BLANK_TEXTS * 2,
        "One two",
        "one\nTWO ",
        "one two three",
        "É a b c d",
        "é a b c d",
    ]
    chain_words = make_random_words("chain", 100)
    for _ in range(30):
        chain_words = apply_random_edits(chain_words, 1, rng)
        texts.append(" ".join(chain_words))
    for pair_index in range(60):
        # Sharing 85 of 100 shingles meets the threshold exactly; 84 falls below it.
        words = make_random_words(pair_index, 104)
        texts += [" ".join(words), " ".join(words[: 88 + pair_index % 2])]
    long_doc = make_random_words("long", 50_000)
    texts += [
        " ".join(long_doc),
        " ".join(apply_random_edits(long_doc, 20, rng)),
        " ".join(long_doc[:25_000] + make_random_words("end", 25_000)),
    ]
    rows = assign_random_ids(texts)
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows), 0.85),
        compute_expected_groups(rows, 0.85),
    )


def test_groups_much_larger_than_leaf_size_stay_connected(spark):
    rng = random.Random(2)
    base = make_random_words("base", 90)
    variant = apply_random_edits(base, 3, rng)
    texts = [
        " ".join(apply_random_edits(words, rng.randint(0, 4), rng))
        for words in (base, variant)
        for _ in range(150)
    ]
    rows = assign_random_ids([*texts, *map(prose, range(20))])
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), 0.8, leaf_weight=8
    )
    assert_same_rows(groups_df, compute_expected_groups(rows, 0.8))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, prose(1)),
        (3, prose(1)),
        (4, prose(1)),
        (5, None),
        (6, None),
        (None, prose(1)),
        (None, prose(1)),
    ]
    deduplicated_rows = drop_near_duplicates(
        make_documents_df(spark, [*rows, (7, prose(2)), (7, prose(3))])
    ).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == {
        3: 1,
        5: 1,
        6: 1,
        7: 1,
        None: 2,
    }
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        required_tree_count(1.0, 0.999)
        == 1
        < required_tree_count(0.85, 0.99)
        < required_tree_count(0.85, 0.999)
        < required_tree_count(0.8, 0.999)
    )


def test_rejects_invalid_recall(spark):
    with pytest.raises(ValueError, match="recall"):
        find_near_duplicate_groups(make_documents_df(spark, []), recall=1)
