import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from queixario.llm.mixing import assign_cyclic_weights, mix_sources, repeat_rows
from tests.support import assert_same_rows


def make_sized_documents_df(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    return df.withColumns(
        dict.fromkeys(["weight", "rank", "_row", "_plan", "_right_source"], lit("mine"))
    )


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def compute_expected_targets(sizes, weights, total):
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        size_per_weight = (total - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: size_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, strained):
    rng = random.Random(0)
    counts = {"B": 40, "a": 3000, "b": 700, "c": 900, "é": 5, None: 2000}
    rows = [
        (source, int(rng.lognormvariate(4, 1)))
        for source, count in counts.items()
        for _ in range(count)
    ]

    def build_mix(session):
        docs_df = make_sized_documents_df(
            session, [(doc_id, *row) for doc_id, row in enumerate(rows)]
        )
        return mix_sources(
            docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), total_share=1.5
        )

    mixed_rows = build_mix(spark).collect()
    sizes = {
        source: sum(size for row_source, size in rows if row_source == source)
        for source in counts
    }
    targets = compute_expected_targets(
        sizes, dict(zip(counts, (5, 2, 1) * 2)), 1.5 * sum(sizes.values())
    )
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == pytest.approx(
            (sizes[source], target)
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies for row in source_rows} <= {
            target // sizes[source],
            min(target // sizes[source] + 1, 2),
        }
    assert all(row[3:8] == ("mine",) * 5 for row in mixed_rows)
    assert_same_rows(build_mix(strained), list(map(tuple, mixed_rows)))


def test_inclusion_probability_is_proportional_to_importance_and_capped_at_one(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a' AS source", "1 AS size"
    )
    docs_df = docs_df.withColumn("worth", expr("array(1, 3, 99)[doc_id % 3]"))
    mixed_df = mix_sources(
        docs_df, make_weights_df(spark, a=1.0), total_share=0.6, importance="worth"
    )
    assert mixed_df.agg(F.sum("copies")).first()[0] == 18_000
    assert dict(mixed_df.groupBy("worth").avg("copies").collect()) == pytest.approx(
        {1: 0.2, 3: 0.6, 99: 1.0}, abs=0.015
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", None),
        (2, "a", -4),
        (3, "empty", 0),
        (4, "unweighted", 9),
    ]
    mixed_df = mix_sources(
        make_sized_documents_df(spark, rows),
        make_weights_df(spark, a=1.0, empty=5.0, absent=1.0),
        total_share=9,
    )
    assert_same_rows(
        mixed_df.select("doc_id", "target", "copies"),
        [(1, 40, 2), (1, 40, 2), (None, 40, 2), (2, 40, 2), (3, 0, 0), (4, 0, 0)],
    )
    assert_same_rows(
        repeat_rows(mixed_df).filter("doc_id > 1").select("doc_id", "copy"),
        [(2, 1), (2, 2)],
    )


def test_empty_table(spark):
    assert mix_sources(
        make_sized_documents_df(spark, []), make_weights_df(spark, a=1.0)
    ).isEmpty()
