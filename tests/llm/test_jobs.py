"""Validate the jobs on the sample tables against reference SQL, brute-force results or held-out labels."""

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, when

from queixario.llm import jobs
from queixario.statements import render_statement
from tests.llm.samples import tokenize
from tests.support import assert_same_rows, read_rows


@pytest.mark.parametrize("job", [jobs.near_duplicates, jobs.repeated_passages])
def test_job_matches_reference_sql(spark, small_dir, job):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(render_statement(job.__name__)).to_arrow_table()
    actual = job(spark, small_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, small_dir, tmp_path, job, label
):
    scores_df = job(spark, small_dir)
    labels_df = jobs.read_table(spark, small_dir, "labels")
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row[label] for row in held_out_rows]) > 0.95

    flipped_label = (
        when(col("held_out"), 1 - col(label)).otherwise(col(label)).alias(label)
    )
    labels_df.join(scores_df, "doc_id").select("doc_id", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    jobs.read_table(spark, small_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    before, after = (
        dict(df.select("doc_id", "score").collect())
        for df in (scores_df, job(spark, str(tmp_path)))
    )
    assert after == pytest.approx(before)


def test_nearest_neighbour_search_has_high_recall(spark, small_dir):
    embeddings = np.array(
        [row["embedding"] for row in read_rows(small_dir, "embeddings")]
    )
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    query_ids = range(0, len(embeddings), 50)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-embeddings @ embeddings[query_id])[1:6]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.find_embedding_neighbours(spark, small_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, small_dir
):
    scores_df = jobs.compute_language_model_scores(spark, small_dir)
    train_totals, held_out_totals = (
        scores_df.groupBy("held_out", "train_tokens")
        .sum()
        .orderBy("held_out")
        .collect()
    )
    assert (
        train_totals["sum(n_tokens)"]
        == train_totals["sum(n_known)"]
        == train_totals.train_tokens
    )
    assert held_out_totals["sum(score)"] > held_out_totals["sum(base_score)"]


def test_contamination_matches_brute_force_substring_search(spark, small_dir):
    items = read_rows(small_dir, "benchmark")
    expected = {
        doc["doc_id"]: [
            item["item_id"] for item in items if item["text"] in doc["text"]
        ]
        for doc in read_rows(small_dir, "documents")
    }
    assert any(expected.values())
    assert (
        dict(
            jobs.detect_benchmark_contamination(spark, small_dir)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )


def test_source_mix_increases_word_count_by_50_percent(spark, small_dir):
    word_counts = {
        doc["doc_id"]: len(tokenize(doc["text"]))
        for doc in read_rows(small_dir, "documents")
    }
    mix = jobs.compute_source_mix(spark, small_dir).collect()
    assert {row.doc_id: row.size for row in mix} == word_counts
    assert sum(row.taken for row in mix) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=0.01
    )
