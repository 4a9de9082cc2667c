"""Compare operators with pure Python reference results, splitting groups as they would be on large tables."""

import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, when
from queixario.operators.components import find_connected_components
from queixario.operators.dedup import keep_latest
from queixario.operators.history import build_version_history
from queixario.operators.joins import join_lookup, join_null_safe
from queixario.operators.ranking import Ranking, ranking_sort_key, with_ranks
from queixario.operators.skew import (
    SLICE_COLUMN,
    max_rows_per_slice,
    slice_large_groups,
    with_group_totals,
)
from queixario.operators.typos import SECTION_LENGTH, find_pairs_within_one_edit
from tests.support import assert_same_rows, day


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("metric_type", "metrics"),
    [
        ("bigint", [None, -(2**63), 0, 1, 1, 1, 2**63 - 2, 2**63 - 1]),
        ("decimal(10,2)", [None, Decimal("-1.5"), Decimal(2)]),
    ],
)
def test_ranks_are_exact_with_skewed_group_and_many_ties(session, metric_type, metrics):
    rng = random.Random(0)
    names = [None, "", "\ufffd", "\U0001f3e6", *map(str, range(900))]
    rows = [
        (
            rng.choice([None, None, None, 1, 1, rng.randrange(50)]),
            rng.choice(metrics),
            name,
        )
        for name in names
    ]
    group_counts, expected = Counter(), []
    for row in sorted(
        rows,
        key=lambda row: (row[1] is None, -(row[1] or 0), row[2] is None, row[2] or ""),
    ):
        group_counts[row[0]] += 1
        expected.append((group_counts[row[0]], *row))
    df = session.createDataFrame(rows, f"period int, metric {metric_type}, name string")
    assert_same_rows(
        with_ranks(df, Ranking("rank", ["period"], "metric", "name"), before="period"),
        expected,
    )


def test_skewed_group_with_tied_metrics_is_split_evenly(spark):
    row_count = 600_000
    df = spark.range(row_count).select(
        when(col("id") % 3 > 0, col("id") % 500).alias("period"),
        lit(1).alias("metric"),
        format_string("BANCO %d", "id").alias("name"),
    )
    slicing = slice_large_groups(
        df, ["period"], ranking_sort_key("metric", "name"), row_count
    )
    max_slice_size = (
        slicing.assign(df)
        .groupBy("period", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert [row.period for row in slicing.cuts.collect()] == [None]
    assert max_slice_size < 1.6 * max_rows_per_slice(spark, row_count) < row_count / 10


def test_balanced_groups_are_not_split(spark):
    df = spark.range(100_000).withColumn("period", col("id") % 100)
    assert slice_large_groups(df, ["period"], col("id"), 100_000) is None


def test_group_totals(session):
    rows = [(None if i % 3 else i % 2, i) for i in range(200)]
    df = session.createDataFrame(rows, "key int, value int")
    totals_df = with_group_totals(
        df, ["key"], {"least": (F.min, "value"), "sum": (F.sum, "value")}, len(rows)
    )
    groups = {
        key: [value for row_key, value in rows if row_key == key] for key, _ in rows
    }
    assert_same_rows(
        totals_df,
        [(key, value, min(groups[key]), sum(groups[key])) for key, value in rows],
    )


def test_deduplication_keeps_latest_load_and_breaks_ties_by_source_position(spark):
    rows = [
        (None, day(1), "/a", 1),
        (None, day(1), "/b", 2),
        (None, day(1), "/b", 3),
        (None, day(0), "/c", 1),
    ]
    df = spark.createDataFrame(
        rows * 2, "key int, data_carga timestamp_ntz, _path string, _record int"
    )
    assert_same_rows(keep_latest(df, ["key"]), [rows[1]])


def test_null_safe_join_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, "a"), (0, "b")], "key int, left string")
    right_df = spark.createDataFrame([(None, "c")], "key int, right string")
    assert_same_rows(
        join_null_safe(left_df, right_df, ["key"], "left"),
        [(None, "a", "c"), (0, "b", None)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_on_skewed_key_matches_null_safe_join(session, how):
    df = session.range(300).withColumn("key", when(col("id") % 3 > 0, col("id") % 7))
    lookup_df = session.createDataFrame(
        [(None, "hot"), (1, "one"), (99, "unused")], "key bigint, value string"
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how),
        join_null_safe(df, lookup_df, ["key"], how),
    )


def test_version_history_handles_keys_with_many_loads(session):
    rng = random.Random(0)
    values_by_key = {
        None: [
            value
            for _ in range(60)
            for value in [rng.choice([None, 1, 2])] * rng.choice([1, 1, 2, 70])
        ],
        "steady": [7] * 300,
        "brief": [None],
    }
    rows, expected = [], []
    for key, values in values_by_key.items():
        rows += [
            (key, value, day(load_day), 1) for load_day, value in enumerate(values)
        ]
        rows += [(key, -1, day(load_day), 2) for load_day in range(len(values))]
        start = 0
        for version, (value, run) in enumerate(itertools.groupby(values), 1):
            end = start + len(list(run))
            expected.append(
                (
                    key,
                    version,
                    value,
                    day(start),
                    day(end) if end < len(values) else None,
                    end - start,
                )
            )
            start = end
    df = session.createDataFrame(
        rows, "key string, value int, data_carga timestamp_ntz, row_id bigint"
    )
    assert_same_rows(build_version_history(df, ["key"], ["value"]), expected)


@pytest.mark.parametrize(
    ("session", "length"), [("spark", 300), ("strained", 20_000)], indirect=["session"]
)
def test_connected_components_handle_long_chain_and_high_degree_hub(session, length):
    nodes = [f"{i:05}" for i in range(length + 400)]
    random.Random(0).shuffle(nodes)
    chain_nodes = nodes[:length]
    hub_nodes = nodes[length:-10]
    isolated_nodes = nodes[-10:]
    edges = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain_nodes)
        for offset in (0, 1)
    ]
    edges += [(node, "hub") for node in hub_nodes] + [
        (node, node) for node in isolated_nodes
    ]
    expected = [
        (node, min_node)
        for min_node, *others in map(sorted, (chain_nodes, hub_nodes))
        for node in others
    ]
    edges_df = session.createDataFrame(edges, "name string, via string")
    assert_same_rows(find_connected_components(edges_df, "name", "via"), expected)


@pytest.mark.parametrize("section_length", [1, 2, 3, SECTION_LENGTH])
def test_fuzzy_join_finds_all_pairs_within_one_edit(spark, section_length):
    texts = [
        "".join(letters)
        for length in range(1, 7)
        for letters in itertools.product("ab", repeat=length)
    ]
    texts += ["x" * 400, "x" * 399 + "y", "y" + "x" * 400, "y" + "x" * 398 + "y"]

    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    expected = [(text, text, 0) for text in texts]
    expected += [
        (*pair, 1)
        for pair in itertools.permutations(texts, 2)
        if is_one_edit_apart(*sorted(pair, key=len))
    ]
    left_df = spark.createDataFrame(zip(texts), "one string")
    assert_same_rows(
        find_pairs_within_one_edit(left_df, left_df.toDF("other"), section_length),
        expected,
    )


def test_fuzzy_join_compares_long_strings_without_truncation(spark):
    text = "".join(random.Random(0).choices("abcdef", k=200_000))
    left_df = spark.createDataFrame([(text,)], "one string")
    right_df = spark.createDataFrame(
        zip([f"{text}x", f"x{text[1:]}", f"x{text}x"]), "other string"
    )
    pairs_df = find_pairs_within_one_edit(left_df, right_df).select(
        F.length("other"), "distance"
    )
    assert_same_rows(pairs_df, [(200_001, 1), (200_000, 1)])
